"""Reports on the stored messages of a topic."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    lag,
    length,
    lit,
    regexp_extract_all,
    shiftright,
    size,
    when,
)

from tallymill.functions.clock import batch_id, seconds_between
from tallymill.operators.halving import with_halving_average
from tallymill.sources.messages import explode_words

LATE_AFTER_SECONDS = 30
# Offsets are aggregated in ranges of 2**6, then 2**24 and 2**44, and finally per shard. No step
# merges more than 2**20 rows per group, regardless of shard size or offset sparsity.
_MASK_BITS = 6
_SPAN_BITS = (24, 44)


def count_words_per_batch(messages: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` per ``batch_id``, a two-second arrival-time window."""
    words = explode_words(
        messages.select(batch_id(col("arrived_at")).alias("batch_id"), "value")
    )
    return words.groupBy("batch_id", "word").agg(count("*").alias("occurrences"))


def compute_word_count_ema(messages: DataFrame) -> DataFrame:
    """Return ``count_words_per_batch`` with each word's exponential moving ``average`` over batches containing it."""
    return with_halving_average(
        count_words_per_batch(messages), ["word"], "batch_id", "occurrences", "average"
    )


def compute_offset_audit(messages: DataFrame) -> DataFrame:
    """Report received, redelivered, null and late message counts and offset gaps for each shard."""
    ranges = _build_offset_ranges(messages)
    for bits in _SPAN_BITS:
        ranges = _merge_offset_ranges(
            ranges.withColumn("span", shiftright("first_offset", bits)),
            ["shard_id", "span"],
        )
    return _merge_offset_ranges(ranges, ["shard_id"]).selectExpr(
        "shard_id",
        "messages",
        "deliveries - messages AS redelivered",
        "first_offset",
        "last_offset",
        "gaps",
        "last_offset - first_offset - (messages - 1) AS missing",
        "longest_gap",
        "null_values",
        "late",
    )


def _build_offset_ranges(messages: DataFrame) -> DataFrame:
    """Aggregate each range of 64 offsets using bitmasks, which deduplicate redeliveries before the shuffle."""
    offset_bit = expr("shiftleft(1L, CAST(msg_offset & 63 AS int))")
    is_late = seconds_between(col("sent_at"), col("arrived_at")) > LATE_AFTER_SECONDS
    masks = messages.groupBy(
        "shard_id", shiftright("msg_offset", _MASK_BITS).alias("span")
    ).agg(
        count("*").alias("deliveries"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        bit_or(offset_bit).alias("present"),
        bit_count(bit_or(when(col("value").isNull(), offset_bit).otherwise(0))).alias(
            "null_values"
        ),
        bit_count(bit_or(when(is_late, offset_bit).otherwise(0))).alias("late"),
    )
    gaps = regexp_extract_all(F.bin("present"), lit("0++(?=1)"), 0)
    longest_gap = coalesce(length(array_max(gaps)), lit(0))
    return masks.withColumns(
        {
            "messages": bit_count("present"),
            "gaps": size(gaps),
            "longest_gap": longest_gap,
        }
    )


def _merge_offset_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Merge offset ranges into one per key, including the gaps between consecutive ranges."""
    previous_end = lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    return (
        ranges.withColumn("gap_before", col("first_offset") - previous_end - 1)
        .groupBy(*keys)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("deliveries", "messages", "null_values", "late")
            ],
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            expr("sum(gaps) + count_if(gap_before > 0)").alias("gaps"),
            expr("max(greatest(longest_gap, gap_before))").alias("longest_gap"),
        )
    )
