"""Queries over ``video_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics import sketches, videos
from tallymill.jobs import models, video_reports, video_tables
from tallymill.jobs.replay import prepare_stream_source
from tallymill.models import segments, views
from tallymill.operators.ranking import top_n_by_metric
from tallymill.scratch import new_scratch_path
from tallymill.sources.tables import read_table, table_path
from tallymill.sources.videos import (
    get_latest_videos,
    parse_video_records,
    with_guarded_measures,
)
from tallymill.streaming.videos import track_category_views, track_uploaders


def _get_crawl_path(data_dir: str) -> str:
    return table_path(data_dir, "video_lines")


def _read_video_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_video_records(read_table(spark, data_dir, "video_lines"))


def _read_latest_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_videos(_read_video_records(spark, data_dir))


def long_enough_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl lines that have at least six fields."""
    return _read_video_records(spark, data_dir).select("line_id", "crawl_date", "value")


def guarded_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's validated age, views, views per day and rating, as used in the reports."""
    measures_df = with_guarded_measures(_read_video_records(spark, data_dir))
    return measures_df.select(
        "line_id", "video_id", "guard_ok", "age", "views", "view_rate", "rating"
    )


def guarded_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's age and views, defaulting both to 0 if either fails validation."""
    return guarded_measures(spark, data_dir).select("line_id", "age", "views")


def view_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's views divided by its age in days."""
    return guarded_measures(spark, data_dir).select("line_id", "view_rate")


def guarded_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's rating, or null if it fails validation."""
    return guarded_measures(spark, data_dir).select("line_id", "rating")


def uploads_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per category."""
    return videos.report(_read_video_records(spark, data_dir), "category_uploads")


def uploads_by_uploader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per uploader."""
    return videos.report(_read_video_records(spark, data_dir), "uploader_uploads")


def avg_views_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean views per category, counting records that fail validation as 0 views."""
    return videos.report(_read_video_records(spark, data_dir), "avg_views")


def most_viewed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by mean views."""
    return top_n_by_metric(
        avg_views_by_category(spark, data_dir), videos.TOP_N, "category", "avg_views"
    )


def guard_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the validation rule's two-character minimum affects each category's mean views."""
    return videos.compare_guards(_read_video_records(spark, data_dir))


def ratings_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted and weighted mean rating per category."""
    return videos.compute_ratings_by_category(_read_video_records(spark, data_dir))


def crawl_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record, video and uploader counts and mean views by crawl and category, with all subtotals."""
    return videos.compute_crawl_rollup(_read_video_records(spark, data_dir))


def view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's view growth between successive crawls in which it appears."""
    return videos.compute_view_growth(_read_video_records(spark, data_dir))


def fastest_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top five videos by average daily views."""
    return videos.get_top_videos_by_daily_views(_read_latest_videos(spark, data_dir))


def busiest_uploaders_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top five uploaders by distinct video count."""
    return videos.get_top_uploaders_per_category(_read_latest_videos(spark, data_dir))


def uploader_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each uploader's videos, categories, views and top video."""
    return videos.build_uploader_profiles(_read_latest_videos(spark, data_dir))


def view_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each category's views are in its most viewed videos."""
    return videos.compute_view_concentration(_read_latest_videos(spark, data_dir))


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uploader overlap for each pair of categories."""
    return sketches.estimate_category_overlap(_read_video_records(spark, data_dir))


def view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of views per category."""
    return sketches.estimate_view_quantiles(_read_video_records(spark, data_dir))


def views_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of views on video age and length for each category."""
    return views.fit_views_regression(_read_latest_videos(spark, data_dir))


def uploader_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group uploaders into five segments by upload volume, video length and audience."""
    return segments.compute_uploader_segments(_read_latest_videos(spark, data_dir))


def typed_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the crawl into a typed table."""
    return video_tables.load_videos(
        spark, _get_crawl_path(data_dir), new_scratch_path(spark)
    )


def current_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all crawls into a table of each video's latest state."""
    return video_tables.merge_crawls(
        spark, _get_crawl_path(data_dir), new_scratch_path(spark)
    )


def distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches for each crawl and estimate distinct video and uploader counts per category."""
    return video_tables.sketch_crawls(
        spark, _get_crawl_path(data_dir), new_scratch_path(spark)
    )


def uploads_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write upload counts per category and flag the top five."""
    return video_reports.uploads_by_category(
        spark, _get_crawl_path(data_dir), new_scratch_path(spark)
    )


def top_uploaders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write upload counts per uploader and return the top five."""
    return video_reports.top_uploaders(
        spark, _get_crawl_path(data_dir), new_scratch_path(spark)
    )


def avg_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mean views per category and their chart data, and return the top five."""
    return video_reports.average_views(
        spark, _get_crawl_path(data_dir), new_scratch_path(spark)
    )


def viral_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mean views and mean daily views per category, and flag the top five by daily views."""
    return video_reports.viral_categories(
        spark, _get_crawl_path(data_dir), new_scratch_path(spark)
    )


def all_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four reports from a single scan and return the top five rows of each."""
    return video_reports.video_reports(
        spark, _get_crawl_path(data_dir), new_scratch_path(spark), list(videos.REPORTS)
    )


def published_crawl_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each crawl's per-uploader counts to the same path and return the top five read back after each write."""
    return video_reports.publish_crawl_reports(
        spark,
        _get_crawl_path(data_dir),
        new_scratch_path(spark),
        new_scratch_path(spark),
    )


def predicted_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorized and held-out videos."""
    return models.fill_categories(
        spark, _get_crawl_path(data_dir), new_scratch_path(spark)
    )


def predicted_virality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which held-out videos will have high view growth, using each video's first crawl record."""
    return models.spot_viral_videos(
        spark, _get_crawl_path(data_dir), new_scratch_path(spark)
    )


def streamed_category_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the crawl and maintain upload counts and mean views per category."""
    source = prepare_stream_source(spark, data_dir, "video_lines")
    return track_category_views(
        spark, source, new_scratch_path(spark), new_scratch_path(spark)
    )


def streamed_uploaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the crawl and maintain distinct video counts per uploader."""
    source = prepare_stream_source(spark, data_dir, "video_lines")
    return track_uploaders(
        spark, source, new_scratch_path(spark), new_scratch_path(spark)
    )
