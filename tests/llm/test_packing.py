import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import queries
from tallymill.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    tokenize_into_pieces,
    with_placement,
)
from tallymill.llm.packing_plan import pack_best_fit_decreasing, plan_sequences
from tallymill.llm.queries import WORD_TOKENIZER, get_tokenizer_path
from tallymill.llm.words import WordwiseEncoder
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, make_numbered_documents

_HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 12), max_size=12)


def _reference_chunks(rows, tokenizer_name: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    return chunks


def _checked_sequence_lengths(placements: list, capacity: int) -> list[int]:
    """Assert that each sequence is contiguous and within capacity, and return the token counts."""
    lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id] <= capacity - row.length
        lengths[row.sequence_id] += row.length
    return list(lengths.values())


@settings(deadline=None)
@given(_HISTOGRAMS)
def test_plan_places_each_chunk_once_within_capacity(counts):
    plan = plan_sequences(counts, 30)
    assert all(0 < sum(pattern) <= 30 and repeats > 0 for pattern, repeats in plan)
    assert (
        Counter(length for pattern, repeats in plan for length in pattern * repeats)
        == counts
    )


@settings(deadline=None)
@given(_HISTOGRAMS)
def test_batched_best_fit_matches_sequential_best_fit(counts):
    bin_loads = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 30), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    assert sorted(
        sum(pattern)
        for pattern, repeats in pack_best_fit_decreasing(counts, 30)
        for _ in range(repeats)
    ) == sorted(bin_loads)


def test_plan_fills_gaps_left_by_best_fit_decreasing():
    counts = {
        90: 10**9,
        10: 10**9,
        51: 6 * 10**9,
        27: 6 * 10**9,
        26: 6 * 10**9,
        23: 12 * 10**9,
    }
    plan = plan_sequences(counts, 100)
    assert sorted(plan) == [
        ((27, 27, 23, 23), 3 * 10**9),
        ((51, 26, 23), 6 * 10**9),
        ((90, 10), 10**9),
    ]
    assert (
        sum(repeats for _, repeats in pack_best_fit_decreasing(counts, 100))
        == 12 * 10**9
    )


def test_plan_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="1 to 30 tokens"):
        plan_sequences({31: 1}, 30)


@pytest.mark.parametrize("tokenizer", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_tokenizer(spark, tokenizer):
    texts = [
        "It's  ΟΔΟΣ\u00a0e\u0301 \u0301x",
        "a<|endoftext|> b\x1cc\u2003d",
        "1 2 3",
        "1 2 3 4",
        "x" * 500,
        "梦\r\n",
    ]
    chunks_df = tokenize_into_pieces(
        make_numbered_documents(spark, texts), get_tokenizer_path(tokenizer), capacity=4
    )
    assert_rows(chunks_df, _reference_chunks(enumerate(texts), tokenizer, 4))


def test_word_cache_stays_bounded_and_correct():
    encoder = WordwiseEncoder(
        lambda words: [[int(word)] * (int(word) % 3) for word in words], most_words=10
    )
    for start in range(0, 60, 4):
        numbers = [1, *range(start, start + 6), 1]
        ids = encoder(pa.array([" ".join(map(str, numbers)), ""])).to_pylist()
        assert (
            ids == [[number for number in numbers for _ in range(number % 3)], []]
            and len(encoder._words) <= 16
        )


def test_sample_corpus_packs_into_minimum_number_of_sequences(
    spark, sample_dir, sample_texts
):
    placements = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in _reference_chunks(
            sample_texts.items(), WORD_TOKENIZER, 2048
        )
    ]
    assert sorted(row[:5] for row in placements) == sorted(expected)
    lengths = _checked_sequence_lengths(placements, 2048)
    assert len(lengths) == math.ceil(sum(lengths) / 2048)


def test_placement_of_skewed_lengths_is_independent_of_partitioning(spark):
    chunks_df = spark.range(6000).selectExpr(
        "id", "if(id % 3 = 0, id % 50 + 1, 7) AS length"
    )
    placements = sorted(with_placement(chunks_df, 50).collect())
    assert (
        len(placements) == 6000 and min(_checked_sequence_lengths(placements, 50)) > 0
    )
    assert sorted(with_placement(chunks_df.repartition(3), 50).collect()) == placements


def test_edge_case_rows(odd_docs):
    placements_df = with_placement(
        tokenize_into_pieces(odd_docs, get_tokenizer_path(WORD_TOKENIZER))
    )
    assert_rows(
        placements_df.drop("sequence_id", "offset"),
        _reference_chunks(EDGE_CASE_DOCUMENTS, WORD_TOKENIZER, 2048),
    )
    sequences = dict(
        assemble_sequences(placements_df).select("sequence_id", "ids").collect()
    )
    rows = placements_df.collect()
    assert sorted(len(ids) // 4 for ids in sequences.values()) == sorted(
        _checked_sequence_lengths(rows, 2048)
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_empty_input(no_docs):
    assert_rows(
        with_placement(
            tokenize_into_pieces(no_docs, get_tokenizer_path(WORD_TOKENIZER))
        ),
        [],
    )
