"""Approximate analytics using fixed-size sketches that are built per partition and merged losslessly."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from tallymill.analytics.videos import ALL
from tallymill.analytics.words import tokenize
from tallymill.scratch import ScratchTable
from tallymill.sources.videos import with_counts

# 2**14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
_DISTINCT_BITS = 14
# 2**15 retained hashes give overlap estimates a standard error of at most 0.003.
_OVERLAP_BITS = 15
# Each sketch is up to 256 KB, so a block is at most a few megabytes.
_CATEGORIES_PER_BLOCK = 12
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 5000
# Per-partition word sketches are merged in this many tasks before a final single-task merge.
_MERGE_TASKS = 64


def build_distinct_sketch(column: str) -> Column:
    """Return a HyperLogLog sketch aggregate for a column. Values are hashed first so empty strings are counted."""
    return hll_sketch_agg(xxhash64(column), _DISTINCT_BITS)


def build_crawl_sketches(
    records: DataFrame, keys: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute record counts and video and uploader sketches per category, crawl and any additional ``keys``."""
    return records.groupBy("category", "crawl_date", *keys).agg(
        *extra_aggs,
        count("*").alias("records"),
        build_distinct_sketch("video_id").alias("video_sketch"),
        build_distinct_sketch("uploader").alias("uploader_sketch"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct videos and uploaders by category, per crawl and for ``all``, from ``build_crawl_sketches``."""
    crawl = explode(array(col("crawl_date").cast("string"), lit(ALL)))
    return (
        sketches.withColumn("crawl", crawl)
        .groupBy("category", "crawl")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("video_sketch")).alias("videos"),
            hll_sketch_estimate(hll_union_agg("uploader_sketch")).alias("uploaders"),
        )
    )


def estimate_category_overlap(records: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of the uploader sets for each pair of categories.

    Only one theta sketch per category is compared, never uploaders or records. Categories are hashed into blocks,
    each joined to itself and all later blocks, so a sketch is shuffled once per block rather than once per pair.
    """
    sketch = theta_sketch_agg(xxhash64("uploader"), _OVERLAP_BITS)
    sketches = ScratchTable(
        records.groupBy("category").agg(sketch.alias("sketch")), categories=count("*")
    )
    num_blocks = max(
        math.ceil(sketches.measured["categories"] / _CATEGORIES_PER_BLOCK), 1
    )
    block_id = pmod(xxhash64("category"), lit(num_blocks)).alias("block")
    blocks = sketches.rows.groupBy(block_id).agg(
        collect_list(struct("category", "sketch")).alias("members")
    )
    left = blocks.selectExpr(
        "block AS asker",
        "members AS own",
        f"explode(sequence(block, {num_blocks - 1})) AS block",
    )
    pairs = (
        left.join(blocks, "block")
        .selectExpr(
            "asker < block AS is_across", "members", "inline(own) AS (first, a)"
        )
        .selectExpr("is_across", "first", "a", "inline(members) AS (second, b)")
        .filter("is_across OR first < second")
    )
    # Size the union to hold both sketches so it samples at the same rate as their intersection.
    union_size = theta_sketch_estimate(theta_union("a", "b", _OVERLAP_BITS + 2))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return pairs.select(
        least("first", "second").alias("category_a"),
        greatest("first", "second").alias("category_b"),
        (intersection_size / union_size).alias("overlap"),
    )


def estimate_view_quantiles(
    records: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate view count percentiles per category. Each result is an observed value, not an interpolation."""
    quantiles = percentile_approx(
        "views", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    summaries = (
        with_counts(records, "views")
        .groupBy("category")
        .agg(
            count("views").alias("records"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("found"),
        )
    )
    exploded = summaries.select(
        "category", "records", explode("found").alias("percent", "views")
    )
    return exploded.select("category", "percent", "records", "views")


def find_frequent_words(lines: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find words with a relative frequency of at least ``min_support``, in one pass and fixed memory.

    Frequency error is below ``min_support / 5``, and no word rarer than ``min_support / 2`` is reported.
    """
    max_tracked = math.ceil(20 / min_support)
    max_results = math.ceil(2 / min_support)
    partial_sketches = (
        tokenize(
            lines.select("value", (spark_partition_id() % _MERGE_TASKS).alias("part"))
        )
        .groupBy("part")
        .agg(
            count("*").alias("words"),
            expr(f"approx_top_k_accumulate(word, {max_tracked})").alias("sketch"),
        )
    )
    # Group by a constant so a task with no sketches to merge emits no row instead of failing.
    merged = partial_sketches.groupBy(lit("whole")).agg(
        F.sum("words").alias("total_words"),
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    estimates = (
        f"inline(approx_top_k_estimate(sketch, {max_results})) AS (word, occurrences)"
    )
    return merged.selectExpr(estimates, "total_words").filter(
        col("occurrences") >= 0.75 * min_support * col("total_words")
    )
