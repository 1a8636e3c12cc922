"""Queries over ``user_lines`` and the previous dump, ``old_user_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics import users as analytics
from tallymill.jobs import users as jobs
from tallymill.jobs.replay import prepare_stream_source
from tallymill.operators.ranking import top_distinct_scores
from tallymill.scratch import new_scratch_path
from tallymill.sources.tables import read_table, table_path
from tallymill.sources.users import (
    get_latest_users,
    extract_row_attributes,
    parse_user_records,
)
from tallymill.streaming.users import track_dump_changes, track_top_reputations


def _get_dump_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, "old_user_lines"), table_path(data_dir, "user_lines")]


def all_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all attributes from each XML row element."""
    return extract_row_attributes(read_table(spark, data_dir, "user_lines"))


def top_reputations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten distinct reputation scores across all valid lines, with one user per score."""
    users_df = parse_user_records(read_table(spark, data_dir, "user_lines"))
    return top_distinct_scores(
        users_df, analytics.LEADERBOARD_SIZE, "reputation", "user_id"
    )


def reputation_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's exact site-wide reputation rank."""
    return analytics.compute_reputation_ranks(
        get_latest_users(read_table(spark, data_dir, "user_lines"))
    )


def top_reputations_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten distinct reputation scores per location."""
    return analytics.get_top_reputations_per_location(
        get_latest_users(read_table(spark, data_dir, "user_lines"), ["Location"])
    )


def typed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump's valid lines into a typed table with decoded text."""
    return jobs.load_users(
        spark, table_path(data_dir, "user_lines"), new_scratch_path(spark)
    )


def user_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every user as cells of a wide-column table."""
    return jobs.export_user_cells(
        spark, table_path(data_dir, "user_lines"), new_scratch_path(spark)
    )


def top_ten_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the top ten distinct reputation scores into a copy of ``prior_top_cells``."""
    dump_path = table_path(data_dir, "user_lines")
    initial_path = table_path(data_dir, "prior_top_cells")
    return jobs.top_ten_users(
        spark, dump_path, new_scratch_path(spark), new_scratch_path(spark), initial_path
    )


def dump_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a user table with the old dump, then the new one, and return the added, removed and changed users."""
    target_path, (old_dump_path, new_dump_path) = new_scratch_path(
        spark
    ), _get_dump_paths(data_dir)
    jobs.sync_users(spark, old_dump_path, target_path)
    return jobs.sync_users(spark, new_dump_path, target_path)


def leaderboard_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the leaderboard from the old dump, refresh it from the new one, and return the rank changes."""
    target_path, (old_dump_path, new_dump_path) = new_scratch_path(
        spark
    ), _get_dump_paths(data_dir)
    jobs.refresh_leaderboard(spark, old_dump_path, target_path)
    return jobs.refresh_leaderboard(spark, new_dump_path, target_path)


def streamed_top_reputations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both dumps and track the top ten distinct reputation scores, using each user's latest record."""
    sources = [
        prepare_stream_source(spark, data_dir, table)
        for table in ("old_user_lines", "user_lines")
    ]
    return track_top_reputations(
        spark, sources, new_scratch_path(spark), new_scratch_path(spark)
    )


def streamed_dump_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the complete new dump, diff it against the old one, and return the added, changed and removed users."""
    old_dump_path = table_path(data_dir, "old_user_lines")
    new_dump_source = prepare_stream_source(spark, data_dir, "user_lines")
    return track_dump_changes(
        spark,
        old_dump_path,
        new_dump_source,
        new_scratch_path(spark),
        new_scratch_path(spark),
        complete=True,
    )
