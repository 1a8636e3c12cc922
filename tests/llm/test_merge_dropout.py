import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallymill.llm import merge_dropout, queries
from tallymill.llm.merge_dropout import PieceModel, with_decoded_text, with_piece_ids
from tests.comparing import assert_rows
from tests.llm.corpora import collect_by_text, make_numbered_documents, prose

_FRAGMENTS = [
    " ",
    "  ",
    " " * 70,
    "the",
    "ing",
    "a" * 90,
    "\n",
    "é",
    "梦",
    "\U0001f9ec",
    "<s>",
    "<0x41>",
    "12",
    "====",
]
_TEXTS = st.lists(st.sampled_from(_FRAGMENTS) | st.text(max_size=4), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def model(piece_model) -> PieceModel:
    return PieceModel(Path(piece_model).read_bytes())


@pytest.fixture(scope="module")
def library(piece_model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_model)


def _encode(model: PieceModel, texts: list[str], dropout: float) -> pa.ListArray:
    return model.encode(
        [text.encode() for text in texts], np.arange(len(texts)) << 40, dropout
    )


@settings(deadline=None)
@given(st.lists(_TEXTS.filter(lambda text: "▁" not in text), min_size=1, max_size=5))
def test_ids_match_sentencepiece_without_dropout(model, library, texts):
    assert _encode(model, texts, 0).to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(
    st.lists(_TEXTS | st.just("▁a ▁"), min_size=1, max_size=5),
    st.sampled_from([0, 0.1, 0.5, 1]),
)
def test_every_segmentation_decodes_to_original_text(model, library, texts, dropout):
    ids = _encode(model, texts, dropout)
    assert (
        model.decode(ids) == texts == [library.decode(row) for row in ids.to_pylist()]
    )


def test_vectorized_and_heap_encoders_skip_same_merges(model, monkeypatch):
    texts = [prose(random.Random(0), 500) + " internationalization   " + "=" * 40]
    vectorized_ids = _encode(model, texts, 0.3)
    monkeypatch.setattr(merge_dropout, "_HEIGHTS", (1,))
    assert _encode(model, texts, 0.3) == vectorized_ids


def test_merges_are_skipped_at_dropout_rate(model):
    num_words = 20_000
    assert len(
        _encode(model, ["a" + " a" * (num_words - 1)], 0.25)[0]
    ) == pytest.approx(1.25 * num_words, rel=0.01)
    assert len(_encode(model, ["the thing"], 1)[0]) == len(" the thing")


def test_ids_depend_on_seed_but_not_on_partitioning(spark, piece_model):
    docs_df = make_numbered_documents(spark, [prose(random.Random(1), 200)] * 20)

    def collect_ids(num_partitions: int, seed: int) -> list[tuple]:
        rows = sorted(
            with_piece_ids(
                docs_df.repartition(num_partitions), piece_model, seed=seed
            ).collect()
        )
        return [tuple(row.ids) for row in rows]

    base_ids = collect_ids(1, seed=0)
    assert (
        collect_ids(3, seed=0) == base_ids
        and len({*base_ids, *collect_ids(1, seed=1)}) == 40
    )


def test_sample_corpus_round_trips_and_dropout_increases_token_count(
    spark, sample_dir, sample_texts, library
):
    rows = queries.sampled_segmentations(spark, sample_dir).collect()
    assert {row.doc_id: library.decode(row.ids) for row in rows} == sample_texts
    assert all(row.round_trips and row.n_tokens == len(row.ids) for row in rows)
    assert (
        1.05
        < sum(row.n_tokens for row in rows)
        / sum(map(len, library.encode([*sample_texts.values()])))
        < 1.3
    )


def test_edge_case_rows(odd_docs, piece_model):
    decoded = collect_by_text(
        with_decoded_text(with_piece_ids(odd_docs, piece_model), piece_model), "decoded"
    )
    assert all(result == (text or "") for text, result in decoded.items())


def test_null_and_control_ids_decode_to_empty_string(model):
    assert model.decode(pa.array([None, [1, 2], [None]], pa.list_(pa.int32()))) == [
        "",
        "",
        "",
    ]


def test_empty_input(no_docs, piece_model):
    assert_rows(with_piece_ids(no_docs, piece_model), [])
