import math
import random
from collections import Counter

import numpy as np
import pytest

from tallymill.llm import queries, queries_sql
from tallymill.llm.quality_rules import (
    NUM_BUCKETS,
    QualityThresholds,
    fit_log_ratios,
    with_quality_verdict,
)
from tallymill.scratch import materialize
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpora import (
    VERY_LONG_TEXT,
    collect_by_text,
    make_numbered_documents,
    prose,
)

ZERO_WEIGHTS = np.zeros(NUM_BUCKETS)


def test_sample_corpus_metrics_match_sql_and_verdicts_match_labels(
    spark, sample_dir, sample_labels
):
    verdicts_df = materialize(queries.quality_verdicts(spark, sample_dir))
    assert_matches_sql(
        verdicts_df.drop("kept", "log_ratio"), sample_dir, queries_sql.QUALITY_MEASURES
    )
    held_out_df = verdicts_df.filter(
        "NOT base_failed AND crc32(string(doc_id)) % 3 = 1"
    ).join(sample_labels, "doc_id")
    assert_rows(
        held_out_df.select("quality", "kept").distinct(), [(0, False), (1, True)]
    )
    assert_rows(verdicts_df.filter("base_failed AND kept"), [])


def test_metrics_on_boundary_cases(spark):
    expected = {
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b c A b c": (10, 10, 0, 0, 6),
        "é\u00a0\U0001f33f\v<#>\n \n \nx\nx\nx\r\nx": (6, 10, 3, 2, 4),
        "a a": (2, 2, 0, 0, 0),
    }
    verdicts_df = with_quality_verdict(
        make_numbered_documents(spark, list(expected)), ZERO_WEIGHTS
    )
    assert {row.text: row[2:7] for row in verdicts_df.collect()} == expected


def test_thresholds_are_inclusive(spark):
    def make_text(num_distinct: int, num_repeated: int) -> str:
        return " ".join([*map(str, range(num_distinct)), *["again"] * num_repeated])

    docs = make_numbered_documents(
        spark,
        [make_text(50, 0), make_text(49, 0), make_text(25, 25), make_text(25, 26)],
    )
    verdicts_df = with_quality_verdict(
        docs, np.full(NUM_BUCKETS, -0.25), QualityThresholds(least_log_ratio=-0.25)
    )
    assert_rows(
        verdicts_df.select("doc_id", "kept"), enumerate([True, False, True, False])
    )


def test_log_ratio_matches_exact_ngram_counts_and_is_length_invariant(spark):
    def count_ngrams(texts: list[str]) -> Counter:
        return Counter(
            text[start : start + n]
            for text in texts
            for n in (2, 3)
            for start in range(len(text) - n + 1)
        )

    trusted = ["abab" * 50, "ba" * 70]
    raw = ["abab" * 50, "ba" * 70, "a|b|" * 90, "a|b|" * 900]
    trusted_counts = count_ngrams(trusted)
    raw_counts = count_ngrams(raw)
    scale = trusted_counts.total() / raw_counts.total()
    log_ratios = {
        ngram: math.log((trusted_counts[ngram] + 10) / (count * scale + 10))
        for ngram, count in raw_counts.items()
    }
    expected = [
        np.mean([log_ratios[ngram] for ngram in count_ngrams([text]).elements()])
        for text in raw
    ]

    docs = make_numbered_documents(spark, raw)
    verdicts_df = with_quality_verdict(
        docs,
        fit_log_ratios(make_numbered_documents(spark, trusted), docs.repartition(3)),
    )
    assert [row.log_ratio for row in sorted(verdicts_df.collect())] == pytest.approx(
        expected
    )
    assert expected[0] > 0 > expected[2] == pytest.approx(expected[3], rel=0.01)


def test_keeps_prose_outside_trusted_set_and_filters_lists(spark):
    rng = random.Random(0)
    # The last ten documents are deliberately corrupted.
    texts = [
        prose(rng, 200).replace(" ", " " if doc_id < 90 else " | ")
        for doc_id in range(100)
    ]
    docs = make_numbered_documents(spark, texts)
    verdicts_df = with_quality_verdict(
        docs, fit_log_ratios(docs.filter("doc_id < 30"), docs)
    )
    assert_rows(verdicts_df.filter("kept").select("doc_id"), zip(range(90)))


def test_edge_case_rows(odd_docs):
    verdicts_df = with_quality_verdict(odd_docs, fit_log_ratios(odd_docs, odd_docs))
    assert [
        text
        for text, is_kept in collect_by_text(verdicts_df, "kept").items()
        if is_kept
    ] == [VERY_LONG_TEXT]
    assert_rows(
        verdicts_df.filter("doc_id < 3").select("n_words", "log_ratio", "base_failed"),
        [(0, 0.0, True)] * 2,
    )


def test_empty_input_yields_zero_log_ratios(no_docs, odd_docs):
    assert (
        not fit_log_ratios(no_docs, odd_docs).any()
        and not fit_log_ratios(odd_docs, no_docs).any()
    )
    assert_rows(with_quality_verdict(no_docs, ZERO_WEIGHTS), [])
