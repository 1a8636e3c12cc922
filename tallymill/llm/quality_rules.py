"""Rule-based quality filtering using count metrics and a likelihood ratio against trusted text.

The ratio follows importance resampling with hashed n-grams (Xie, Santurkar, Ma and Liang, 2023). One multinomial
is fitted on the trusted texts and one on the whole raw corpus. A text's mean log ratio per n-gram is near 0
if it resembles trusted text, and strongly negative if it is dominated by n-grams found only in the raw corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.llm.batches import (
    Columns,
    summarize_partitions,
    sum_to_vector,
    to_utf8_bytes,
    with_batch_columns,
)
from tallymill.llm.corpus import text_or_empty
from tallymill.llm.words import hash_word_ngrams

_BUCKET_BITS = 16
NUM_BUCKETS = 1 << _BUCKET_BITS
# Characters counted in ``n_symbols``.
SYMBOLS = b"#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3
_MEASURES_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, log_ratio double"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to pass the quality filter. The log ratio is in nats per n-gram."""

    least_words: int = 50
    most_repeated_percent: int = 50
    least_log_ratio: float = -0.35


def hash_ngrams_to_buckets(text: bytes) -> np.ndarray:
    """Map every byte bigram and trigram in a text to a bucket using multiplicative hashing."""
    byte_values = np.frombuffer(text, np.uint8).astype(np.uint32)
    bigrams = 1 << 16 | byte_values[:-1] << 8 | byte_values[1:]
    trigrams = bigrams[:-1] << 8 | byte_values[2:]
    return (
        np.concatenate([bigrams, trigrams]) * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS
    ).astype(np.intp)


def count_ngrams_per_bucket(docs: DataFrame) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(NUM_BUCKETS, np.int64)
        for batch in batches:
            for text in to_utf8_bytes(batch["text"]):
                np.add.at(counts, hash_ngrams_to_buckets(text), 1)
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts_df = summarize_partitions(
        docs.select(text_or_empty().alias("text")),
        "position int, amount bigint",
        count_partition,
    )
    return sum_to_vector(partial_counts_df, NUM_BUCKETS)


def fit_log_ratios(
    trusted_docs: DataFrame, raw_docs: DataFrame, pseudocount: float = 10.0
) -> np.ndarray:
    """Compute the log ratio of each bucket's probability in ``trusted_docs`` to its probability in ``raw_docs``.

    ``pseudocount`` is added to both the trusted count and the count expected under the raw distribution,
    so low-count buckets have a log ratio near 0. If either corpus is empty, all log ratios are 0.
    """
    trusted_counts = count_ngrams_per_bucket(trusted_docs)
    raw_counts = count_ngrams_per_bucket(raw_docs)
    expected_counts = (
        raw_counts * (trusted_counts.sum() / raw_counts.sum())
        if raw_counts.any()
        else trusted_counts
    )
    return np.log((trusted_counts + pseudocount) / (expected_counts + pseudocount))


def with_quality_verdict(
    docs: DataFrame,
    log_ratios: np.ndarray,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and the flags ``base_failed`` (too short or repetitive) and ``kept`` (passed all checks).

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line), ``n_repeat_words`` (words covered by a repeated word trigram) and the
    mean ``log_ratio``. A text exactly at a threshold passes. A null or empty text gets 0 for every metric and
    fails. Texts are never truncated, and rows are evaluated independently, regardless of id. Other columns are
    preserved unless an output column replaces them, and empty input returns no rows.
    """

    def compute_batch_metrics(texts: pa.Array) -> Columns:
        return list(
            zip(*[_compute_measures(text, log_ratios) for text in to_utf8_bytes(texts)])
        )

    word_count = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.most_repeated_percent * word_count
    )
    return (
        with_batch_columns(
            docs, [text_or_empty()], _MEASURES_SCHEMA, compute_batch_metrics
        )
        .withColumn(
            "base_failed", (word_count < thresholds.least_words) | is_repetitive
        )
        .withColumn(
            "kept",
            ~col("base_failed") & (col("log_ratio") >= thresholds.least_log_ratio),
        )
    )


def _compute_measures(text: bytes, log_ratios: np.ndarray) -> tuple:
    words = text.split()
    buckets = hash_ngrams_to_buckets(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        log_ratios.take(buckets).sum() / max(len(buckets), 1),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    _, ngram_ids, counts = np.unique(
        hash_word_ngrams(words, _REPEAT_NGRAM_SIZE),
        return_inverse=True,
        return_counts=True,
    )
    is_covered = np.zeros(len(words), bool)
    is_covered[
        np.flatnonzero(counts[ngram_ids] > 1)[:, None] + np.arange(_REPEAT_NGRAM_SIZE)
    ] = True
    return int(is_covered.sum())
