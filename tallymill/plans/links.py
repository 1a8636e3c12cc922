"""Queries over the related-video links in ``video_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics import links
from tallymill.sources.tables import read_table
from tallymill.sources.videos import get_latest_videos, parse_video_records


def _read_latest_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_videos(
        parse_video_records(read_table(spark, data_dir, "video_lines"))
    )


def inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos and uploaders linking to each video ID, including uncrawled IDs."""
    return links.inlinks(_read_latest_videos(spark, data_dir))


def category_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate links by source and destination category."""
    return links.compute_category_flows(_read_latest_videos(spark, data_dir))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's PageRank."""
    return links.compute_video_pagerank(_read_latest_videos(spark, data_dir))


def components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components in the link graph of crawled videos."""
    return links.compute_video_components(_read_latest_videos(spark, data_dir))


def hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's shortest-path distance in hops from the five most viewed videos."""
    return links.compute_hops_from_most_viewed(_read_latest_videos(spark, data_dir))


def communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each video's community in the link graph and compare it with the declared category."""
    return links.detect_video_communities(_read_latest_videos(spark, data_dir))


def triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's triangle count and local clustering coefficient."""
    return links.count_video_triangles(_read_latest_videos(spark, data_dir))


def suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new related videos per video, based on co-occurrence in related-video lists."""
    return links.compute_video_recommendations(_read_latest_videos(spark, data_dir))
