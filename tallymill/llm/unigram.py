"""A word-level unigram model over the whole corpus, used as the baseline for other language models.

Tokens are the ASCII-lowercased words of a text, followed by one end-of-text token.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from tallymill.llm.batches import Columns, lengths_to_offsets, summarize_partitions
from tallymill.llm.corpus import select_keyed_texts, text_or_empty
from tallymill.llm.words import WordMeasure, WordBatch, with_word_measures
from tallymill.operators.skew import salted_join
from tallymill.scratch import ScratchTable, materialize

# Limits on the number and byte length of common words whose counts are sent to every task. Other words use a join.
MAX_COMMON_WORDS = 300_000
_MAX_COMMON_WORD_LENGTH = 32
_END_TOKEN = ""


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``token`` in the texts. The end-of-text token is the empty string."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = WordBatch(pc.ascii_lower(batch.column(0)))
            yield words.distinct, words.counts()
            yield [_END_TOKEN], [len(batch)]

    partial_counts = summarize_partitions(
        docs.select(text_or_empty().alias("text")),
        "token string, count bigint",
        count_partition,
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


class UnigramModel:
    """A unigram model fitted on ``train_df``, with additive ``smoothing`` and one bucket for all unknown tokens.

    A token's *gain* is its log10 probability minus that of an unknown token.
    """

    def __init__(
        self,
        train_df: DataFrame,
        smoothing: float = 0.5,
        common_words: int = MAX_COMMON_WORDS,
    ):
        self._smoothing = smoothing
        self._counts = ScratchTable(
            count_tokens(train_df),
            total=expr("coalesce(sum(count), 0)"),
            distinct=count("*"),
            ends=expr(f"coalesce(sum(if(token = '{_END_TOKEN}', count, 0)), 0)"),
        )
        self._is_common = _build_common_word_filter(self._counts.rows, common_words)

    def measured(self, docs: DataFrame, *extra_measures: WordMeasure) -> DataFrame:
        """Materialize each row's ``doc``, common-word gain, rare words and any ``extra_measures``."""
        common_counts = self._counts.rows.filter(self._is_common).toArrow()
        smoothing = self._smoothing
        tokens = common_counts["token"].combine_chunks()
        counts = np.append(common_counts["count"].to_numpy(), 0)

        def score_common_words(words: WordBatch) -> Columns:
            train_counts = counts[words.places_in(tokens)]
            is_rare = (train_counts == 0)[words.codes]
            rare_words = words.distinct.take(words.codes[is_rare])
            gains = words.sums(np.log10(1 + train_counts / smoothing))
            return (
                np.diff(words.offsets),
                gains,
                pa.ListArray.from_arrays(
                    lengths_to_offsets(is_rare)[words.offsets], rare_words
                ),
            )

        unigram_measure = WordMeasure(
            "words bigint, gain double, rare array<string>", score_common_words
        )
        measured_df = with_word_measures(
            select_keyed_texts(docs), unigram_measure, *extra_measures
        ).drop("text")
        # Materializing makes the generated IDs stable. They are a narrower join key than the document key.
        return materialize(measured_df.withColumn("row", monotonically_increasing_id()))

    def scores(self, measured_df: DataFrame) -> DataFrame:
        """Look up the rare words in ``measured_df`` and return the scores described in ``compute_unigram_scores``."""
        total_tokens, vocab_size, end_count = (
            self._counts.measured[name] for name in ("total", "distinct", "ends")
        )
        smoothing = self._smoothing
        rare_counts = self._counts.rows.filter(~self._is_common)
        rare_scores = (
            salted_join(
                measured_df.select("row", explode("rare").alias("token")),
                rare_counts,
                "token",
            )
            .groupBy("row")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(1 + col("count") / smoothing)).alias("rare_gain"),
            )
        )
        n_tokens = col("words") + 1
        unknown_log_prob = math.log10(
            smoothing / (total_tokens + smoothing * (vocab_size + 1))
        )
        total_gain = (
            col("gain")
            + zeroifnull("rare_gain")
            + math.log10(1 + end_count / smoothing)
        )
        doc_stats = measured_df.selectExpr(
            "doc", "row", "words", "gain", "size(rare) AS rare"
        ).dropDuplicates(["doc"])
        return doc_stats.join(rare_scores, "row", "left").select(
            "doc",
            n_tokens.alias("n_tokens"),
            (
                col("words")
                - col("rare")
                + zeroifnull("rare_known")
                + int(end_count > 0)
            ).alias("n_known"),
            lit(total_tokens).cast("bigint").alias("train_tokens"),
            (n_tokens * unknown_log_prob + total_gain).alias("unigram_score"),
        )


def compute_unigram_scores(
    docs: DataFrame, train_df: DataFrame, common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Return ``doc``, ``n_tokens``, ``n_known``, ``train_tokens`` and the log10 ``unigram_score`` for each document.

    Null or empty texts contain only the end-of-text token, and long texts are never truncated. Duplicate rows are
    scored as one document, but every occurrence counts in ``train_df``. Extra columns are ignored, and empty input
    returns no rows.
    """
    model = UnigramModel(train_df, common_words=common_words)
    return model.scores(model.measured(docs))


def _build_common_word_filter(counts: DataFrame, max_words: int) -> Column:
    """Build a predicate that matches at most ``max_words`` of the most frequent short words."""
    is_short = octet_length("token") <= _MAX_COMMON_WORD_LENGTH
    histogram = counts.filter(is_short).groupBy(col("count").alias("level")).count()
    top_bins = histogram.orderBy(desc("level")).limit(max_words + 1).toArrow()
    excluded_frequencies = top_bins["level"].to_numpy()[
        np.cumsum(top_bins["count"].to_numpy()) > max_words
    ]
    return is_short & (col("count") > int(excluded_frequencies.max(initial=0)))
