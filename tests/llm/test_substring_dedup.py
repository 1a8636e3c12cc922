import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tallymill.llm import queries
from tallymill.llm.substring_dedup import (
    _GEAR_TABLE,
    Chunks,
    compute_gear_hashes,
    with_repeats_removed,
)
from tallymill.operators import skew
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_numbered_documents,
    prose,
)


def _find_repeated_windows(
    texts: list[str], window_size: int
) -> list[tuple[list[int], list[int]]]:
    """Find duplicate windows of ``window_size`` words by brute force.

    For each text, return the word offsets of windows that occurred earlier and of windows shared with another text.
    """
    occurrences_by_window = defaultdict(list)
    offsets = [([], []) for _ in texts]
    for doc_id, words in enumerate(map(str.split, texts)):
        for start in range(len(words) - window_size + 1):
            occurrences_by_window[tuple(words[start : start + window_size])].append(
                (doc_id, start)
            )
    for occurrences in occurrences_by_window.values():
        for doc_id, start in occurrences[1:]:
            offsets[doc_id][0].append(start)
        for doc_id, start in (
            occurrences if occurrences[0][0] != occurrences[-1][0] else []
        ):
            offsets[doc_id][1].append(start)
    return offsets


def test_vectorized_gear_hash_matches_rolling_hash():
    data = np.random.default_rng(0).integers(256, size=200, dtype=np.uint8)
    rolling_hashes = [0]
    for byte in data:
        rolling_hashes.append((2 * rolling_hashes[-1] + int(_GEAR_TABLE[byte])) % 2**16)
    assert compute_gear_hashes(data).tolist() == rolling_hashes[1:]


def test_insertion_changes_only_nearby_chunks():
    text = prose(random.Random(0), 2000).encode()
    before, after = (
        set(Chunks(version, 3).digests)
        for version in (text, text[:500] + b" new words " + text[500:])
    )
    assert 250 < len(before) < 320 and 0 < len(before - after) <= 3


def test_detects_51_word_duplicates_at_random_offsets():
    rng, num_missed = random.Random(1), 0
    for _ in range(2000):
        passage = prose(rng, 51)
        texts = [
            f"{prose(rng, rng.randrange(5, 30))} {passage} {prose(rng, 20)}"
            for _ in range(2)
        ]
        first, second = (Chunks(text.encode(), 3) for text in texts)
        num_missed += not second.passages(np.isin(second.digests, first.digests), 24)
    assert num_missed <= 2


def test_removes_duplicates_but_keeps_first_occurrence_and_short_phrases(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    rng = random.Random(2)
    passage = "é" + prose(rng, 120)
    phrase = prose(rng, 12)
    intra_doc_passage = prose(rng, 80)
    texts_with_passage = [
        f"{prose(rng, doc_id + 1)} \U0001f33f {passage}\n{prose(rng, 30)}"
        for doc_id in range(40)
    ]
    texts_with_phrase = [f"{phrase}\n{prose(rng, 100)}" for _ in range(40)]
    texts = [
        *texts_with_passage,
        *texts_with_phrase,
        passage.replace(" ", "\n"),
        f"{intra_doc_passage} {prose(rng, 9)} {intra_doc_passage}",
    ]
    rows = sorted(
        with_repeats_removed(
            make_numbered_documents(spark, texts).repartition(3)
        ).collect()
    )

    passage_middle = " ".join(passage.split()[20:100])
    assert rows[0].text == texts[0] and rows[0].shared_chars > len(passage_middle)
    for row, text in zip(rows[1:40], texts[1:]):
        ((start, end),) = row.removed
        assert (
            passage_middle in text[start:end]
            and text[start:end].strip() in f"\U0001f33f {passage}"
        )
        assert (
            row.text == text[:start] + text[end:] and row.removed_chars == end - start
        )
    assert [(row.text, row.shared_chars) for row in rows[40:80]] == [
        (text, 0) for text in texts_with_phrase
    ]
    assert rows[80].removed_chars > len(passage_middle)
    assert (
        rows[81].text.startswith(intra_doc_passage)
        and rows[81].removed_chars > len(intra_doc_passage) / 2
    )


@pytest.mark.parametrize("unit", ["a ", "the ", "ka lo ", "mine ru sate ", "の"])
def test_chunk_size_is_bounded_when_hashes_tie(unit):
    assert np.diff(Chunks((unit * 300).encode(), 3).words_before).max() <= 12


@pytest.mark.parametrize("period", [1, 2, 3, 5])
def test_periodic_text_dedup_is_consistent_with_brute_force_search(spark, period):
    rng, texts = random.Random(period), []
    for _ in range(20):
        words = prose(rng, period).split() * 500
        for length in rng.sample([51, 52, 60, 131, 474], 5):
            passage = " ".join(words[rng.randrange(period) :][:length])
            texts.append(
                f"{prose(rng, rng.randrange(30))} {passage} {prose(rng, rng.randrange(30))}".strip()
            )
    rows = sorted(with_repeats_removed(make_numbered_documents(spark, texts)).collect())

    long_windows = _find_repeated_windows(texts, 51)
    short_windows = _find_repeated_windows(texts, 24)
    for row, text, (repeat_starts, shared_starts), (short_repeat_starts, _) in zip(
        rows, texts, long_windows, short_windows
    ):
        is_removed = [
            any(start <= word.start() < end for start, end in row.removed)
            for word in re.finditer(r"\S+", text)
        ]
        assert all(sum(is_removed[start : start + 51]) >= 24 for start in repeat_starts)
        assert set(np.flatnonzero(is_removed)) <= {
            start + offset for start in short_repeat_starts for offset in range(24)
        }
        passage = " ".join(text.split()[min(shared_starts) : max(shared_starts) + 51])
        assert len(passage) / 2 < row.shared_chars <= len(passage) + 1


def test_match_between_repeated_runs_is_limited_to_shorter_run(spark):
    suffix = prose(random.Random(4), 12)
    texts = [
        "kalo " * 20,
        "mine " * 20,
        "kalo " * 200,
        "rusa " * 22 + suffix,
        "rusa " * 200 + suffix,
    ]
    rows = sorted(with_repeats_removed(make_numbered_documents(spark, texts)).collect())
    assert [row.shared_chars for row in rows[:3]] == [0, 0, 0]
    assert rows[0].text == texts[0] and rows[2].removed_chars > 0.9 * len(texts[2])
    boundary_text = "rusa " * 3
    assert [row.shared_chars for row in rows[3:]] == [
        len(texts[3]),
        len(texts[3]) - len(boundary_text),
    ]


def test_sample_corpus_matches_sequential_dedup_in_id_order(
    spark, sample_dir, sample_texts
):
    seen, expected = set(), []
    for doc_id, text in sorted(sample_texts.items()):
        data, is_duplicate = text.encode(), []
        chunks = Chunks(data, 3)
        for digest in chunks.digests.tolist():
            is_duplicate.append(digest in seen)
            seen.add(digest)
        for start, end in reversed(chunks.passages(np.array(is_duplicate, bool), 24)):
            data = data[:start] + data[end:]
        expected.append((doc_id, data.decode()))
    assert_rows(
        queries.texts_without_repeats(spark, sample_dir).select("doc_id", "text"),
        expected,
    )


def test_same_id_rows_are_not_deduplicated_against_each_other_and_null_ids_sort_last(
    spark,
):
    text = prose(random.Random(3), 100)
    result_df = with_repeats_removed(
        documents(spark, [(None, text), (7, text), (7, text), (8, text)])
    )
    assert_rows(
        result_df.select("doc_id", "text"), [(None, ""), (7, text), (7, text), (8, "")]
    )


def test_edge_case_rows(odd_docs):
    result_df = with_repeats_removed(odd_docs).select(
        "doc_id", "text", "removed_chars", "doc", "shared"
    )
    assert_rows(
        result_df,
        [
            (doc_id, text or "", 0, "doc", "shared")
            for doc_id, text in EDGE_CASE_DOCUMENTS
        ],
    )


def test_empty_input(no_docs):
    assert_rows(with_repeats_removed(no_docs), [])
