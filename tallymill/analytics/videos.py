"""Reports on video crawl records.

Functions that take ``records`` count a video each time it was crawled. Those that take ``videos``
expect one record per video, as returned by ``get_latest_videos``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    ceil,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    greatest,
    grouping,
    lag,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tallymill.functions.numbers import parse_decimal
from tallymill.operators.ranking import latest_per_key, top_n_per_group
from tallymill.operators.running import with_running_totals
from tallymill.sources.videos import DEFAULT_GUARD, with_counts, with_guarded_measures

TOP_N = 5
ALL = "all"
# Wide enough for any sum of view counts.
_WIDE_DECIMAL_TYPE = "decimal(19, 0)"


@dataclass(frozen=True)
class Report:
    """A single metric aggregated over records with validated measures, grouped by ``label``."""

    label: str
    metric: str
    expression: str

    def aggregate(self) -> Column:
        return expr(self.expression).alias(self.metric)


REPORTS = {
    "category_uploads": Report("category", "uploads", "count(*)"),
    "uploader_uploads": Report("uploader", "uploads", "count(*)"),
    "avg_views": Report("category", "avg_views", "avg(views)"),
    "view_rate": Report("category", "avg_view_rate", "avg(view_rate)"),
}


def report(records: DataFrame, name: str, guard: str = DEFAULT_GUARD) -> DataFrame:
    """Compute the named report from ``REPORTS`` and return its label and metric columns."""
    spec = REPORTS[name]
    return (
        with_guarded_measures(records, guard).groupBy(spec.label).agg(spec.aggregate())
    )


def compare_guards(records: DataFrame) -> DataFrame:
    """Compare each category's mean views under both validation guards and count the records where they differ."""
    lenient = with_guarded_measures(records, "numeric").withColumnRenamed(
        "views", "numeric_views"
    )
    return (
        with_guarded_measures(lenient)
        .groupBy("category")
        .agg(
            count("*").alias("records"),
            count_if(col("views") != col("numeric_views")).alias("differing"),
            avg("views").alias("guarded_avg"),
            avg("numeric_views").alias("numeric_avg"),
        )
    )


def compute_ratings_by_category(records: DataFrame) -> DataFrame:
    """Compute each category's mean rating, both unweighted and weighted by the number of ratings."""
    weighted = with_counts(with_guarded_measures(records), "ratings").select(
        "category",
        "rating",
        when(col("rating").isNotNull(), col("ratings").cast("double")).alias("weight"),
    )
    return weighted.groupBy("category").agg(
        count("*").alias("records"),
        count("rating").alias("rated"),
        avg("rating").alias("avg_rating"),
        expr("try_divide(sum(rating * weight), sum(weight))").alias("weighted_rating"),
    )


def compute_crawl_rollup(records: DataFrame) -> DataFrame:
    """Compute record counts, exact distinct videos and uploaders, and mean views by crawl and category, with subtotals.

    Records are pre-aggregated to one row per crawl, category and id before the rollup.
    """
    level = lit(["crawl_category", "crawl", "category", "total"])[
        2 * grouping("crawl") + grouping("category")
    ]
    stacked_ids = "stack(2, true, video_id, false, uploader) AS (is_video, id)"
    sums = [F.sum(name).alias(name) for name in ("records", "views")]
    grouping_sets = [
        ["is_video", "id", *columns]
        for columns in (["crawl", "category"], ["crawl"], ["category"], [])
    ]
    return (
        with_guarded_measures(records)
        .selectExpr(
            "string(crawl_date) AS crawl",
            "category",
            stacked_ids,
            "1 AS records",
            "views",
        )
        .groupBy(*grouping_sets[0])
        .agg(*sums)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(level.alias("level"), *sums)
        .groupBy("level", "crawl", "category")
        .agg(
            expr("sum(records) FILTER (WHERE is_video) AS records"),
            expr("count_if(is_video) AS videos"),
            expr("count_if(NOT is_video) AS uploaders"),
            expr("sum(views) / sum(records) AS avg_views"),
        )
        .fillna(ALL, ["crawl", "category"])
    )


def get_latest_views_per_crawl(records: DataFrame) -> DataFrame:
    """Return the latest record with a valid ``views`` count for each video and crawl."""
    valid_records = with_counts(records, "views").filter("views IS NOT NULL")
    return latest_per_key(valid_records, ["video_id", "crawl_date"], ["line_id"])


def compute_view_growth(records: DataFrame) -> DataFrame:
    """Compute the views gained between consecutive crawls of each video. Each window has one row per crawl."""
    crawl_window = Window.partitionBy("video_id").orderBy("crawl_date")
    deltas = get_latest_views_per_crawl(records).select(
        "video_id",
        "crawl_date",
        lag("crawl_date").over(crawl_window).alias("previous_crawl"),
        "views",
        (col("views") - lag("views").over(crawl_window)).alias("gained"),
    )
    daily_gain = col("gained") / datediff("crawl_date", "previous_crawl")
    return deltas.filter("previous_crawl IS NOT NULL").withColumn(
        "gained_per_day", daily_gain
    )


def get_top_videos_by_daily_views(videos: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each category's top ``n`` videos by views per day of age, among those with valid views and age."""
    valid_videos = with_guarded_measures(videos).filter(
        col("view_rate").isNotNull() & parse_decimal(col("raw_views")).isNotNull()
    )
    top_videos = top_n_per_group(
        valid_videos, n, ["category"], [desc("view_rate"), "video_id"]
    )
    return top_videos.select("category", "rank", "video_id", "uploader", "view_rate")


def get_top_uploaders_per_category(videos: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each category's top ``n`` uploaders by video count, with their share of the category's videos."""
    counts = videos.groupBy("category", "uploader").agg(count("*").alias("videos"))
    totals = counts.groupBy("category").agg(F.sum("videos").alias("total"))
    top_uploaders = top_n_per_group(
        counts, n, ["category"], [desc("videos"), "uploader"]
    ).join(totals, "category")
    return top_uploaders.selectExpr(
        "category", "rank", "uploader", "videos", "videos / total AS share"
    )


def build_uploader_profiles(videos: DataFrame) -> DataFrame:
    """Return each uploader's video and category counts, main category, view statistics and most viewed video."""
    views = col("views")
    per_category = (
        with_counts(videos, "views")
        .groupBy("uploader", "category")
        .agg(
            count("*").alias("videos"),
            count(views).alias("known"),
            F.sum(views).alias("views"),
            F.min(when(views.isNotNull(), struct(-views, "video_id"))).alias("best"),
        )
    )
    return per_category.groupBy("uploader").agg(
        F.sum("videos").alias("videos"),
        count("*").alias("categories"),
        F.min(struct(-col("videos"), "category"))["category"].alias("main_category"),
        F.sum("views").alias("total_views"),
        try_divide(F.sum("views"), F.sum("known")).alias("avg_views"),
        F.min("best")["video_id"].alias("top_video_id"),
    )


def compute_view_concentration(videos: DataFrame) -> DataFrame:
    """Compute each category's exact median views, top 1% view share, and fewest videos covering half the views.

    Videos with equal views are grouped into one histogram bin. Running totals over the bins, in
    descending view order, give every metric without sorting a category in a single task.
    """
    histogram = (
        with_counts(videos, "views")
        .filter("views IS NOT NULL")
        .groupBy("category", "views")
        .agg(count("*").alias("videos"))
        .withColumn("mass", col("views").cast(_WIDE_DECIMAL_TYPE) * col("videos"))
    )
    measures = {"videos": col("videos"), "mass": col("mass")}
    cumulative_histogram = with_running_totals(
        histogram, [desc("views")], measures, within=["category"]
    )

    total_videos = col("videos_in_all")
    videos_before = expr("videos_so_far - videos")

    def views_at_rank(rank: Column) -> Column:
        return F.max(when(col("videos_so_far") >= rank, col("views")))

    top_percent_count = greatest(
        lit(0), least("videos", ceil(total_videos / 100) - videos_before)
    )
    doubled_views_needed = expr("mass_in_all - 2 * (mass_so_far - mass)")
    is_halfway_bin = (doubled_views_needed > 0) & expr("2 * mass_so_far >= mass_in_all")
    videos_needed = call_function("div", doubled_views_needed - 1, 2 * col("views")) + 1
    total_views = F.sum("mass").cast("double")
    return cumulative_histogram.groupBy("category").agg(
        F.sum("videos").alias("videos"),
        (total_views / F.sum("videos")).alias("avg_views"),
        (
            (views_at_rank(total_videos / 2) + views_at_rank((total_videos + 1) / 2))
            / 2
        ).alias("median_views"),
        try_divide(
            F.sum(top_percent_count * col("views").cast("double")), total_views
        ).alias("top_percent_share"),
        F.max(when(is_halfway_bin, videos_before + videos_needed)).alias(
            "videos_for_half"
        ),
    )
