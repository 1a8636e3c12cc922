"""Related-video link graph analytics. All functions expect one record per video, from ``get_latest_videos``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    bool_or,
    col,
    count,
    count_if,
    expr,
    posexplode,
    when,
)

from tallymill.analytics.videos import TOP_N
from tallymill.graph.cocitation import find_cocited_nodes
from tallymill.graph.communities import detect_communities
from tallymill.graph.components import connected_components
from tallymill.graph.distances import compute_hop_distances
from tallymill.graph.pagerank import pagerank
from tallymill.graph.triangles import count_triangles
from tallymill.operators.ranking import top_n_by_metric
from tallymill.operators.skew import salted_join
from tallymill.scratch import materialize
from tallymill.sources.videos import extract_related_ids, with_counts


class LinkGraph(NamedTuple):
    """A graph with videos as numbered nodes and the links between them as edges."""

    nodes: DataFrame
    edges: DataFrame


def build_link_graph(videos: DataFrame, *extra_cols: str) -> LinkGraph:
    """Build and materialize the link graph of crawled videos for the algorithms in ``tallymill.graph``.

    A video's ``line_id`` is used as its node id, so iterations shuffle integers instead of strings.
    """
    indexed_videos = videos.withColumns(
        {"node": col("line_id"), "links": extract_related_ids()}
    )
    nodes = materialize(indexed_videos.select("node", "video_id", *extra_cols, "links"))
    links = nodes.selectExpr("node AS src", "explode(links) AS video_id")
    edges = salted_join(
        links, nodes.selectExpr("video_id", "node AS dst"), "video_id"
    ).select("src", "dst")
    return LinkGraph(nodes.drop("links"), materialize(edges))


def inlinks(videos: DataFrame) -> DataFrame:
    """Count the videos and distinct uploaders that link to each crawled or referenced video id."""
    is_link = col("is_link")
    per_uploader = (
        _explode_video_ids(videos)
        .groupBy(
            "id",
            "is_link",
            when(is_link, col("uploader")).otherwise(col("category")).alias("detail"),
        )
        .count()
    )
    return per_uploader.groupBy(col("id").alias("video_id")).agg(
        F.sum(when(is_link, col("count")).otherwise(0)).alias("inlinks"),
        count_if(is_link).alias("linking_uploaders"),
        bool_or(~is_link).alias("crawled"),
        F.max(when(~is_link, col("detail"))).alias("category"),
    )


def compute_category_flows(videos: DataFrame) -> DataFrame:
    """Count links per source and target category, with their share of the source category's outgoing links.

    Links are pre-aggregated by target id and source category, so a hub yields at most one row per category.
    """
    target_category = F.max(when(~col("is_link"), col("category"))).over(
        Window.partitionBy("id")
    )
    flows = (
        _explode_video_ids(videos)
        .groupBy("id", "is_link", "category")
        .count()
        .withColumn("to_category", target_category)
        .filter("is_link AND to_category IS NOT NULL")
        .groupBy(col("category").alias("from_category"), "to_category")
        .agg(F.sum("count").alias("links"))
    )
    return flows.withColumn(
        "share", col("links") / F.sum("links").over(Window.partitionBy("from_category"))
    )


def compute_video_pagerank(videos: DataFrame) -> DataFrame:
    """Return each video's PageRank ``score`` after 20 iterations."""
    nodes, edges = build_link_graph(videos)
    return pagerank(nodes, edges).join(nodes, "node").select("video_id", "score")


def compute_video_components(videos: DataFrame) -> DataFrame:
    """Return each video's connected ``component``, labelled by its smallest video id, and the component ``size``."""
    members = materialize(connected_components(*build_link_graph(videos)))
    components = members.groupBy("component").agg(
        F.min("video_id").alias("name"), count("*").alias("size")
    )
    return salted_join(members, components, "component").selectExpr(
        "video_id", "name AS component", "size"
    )


def compute_hops_from_most_viewed(videos: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each video's hop distance from the nearest of the ``n`` most viewed videos, or null if unreachable."""
    nodes, edges = build_link_graph(with_counts(videos, "views"), "views")
    sources = materialize(top_n_by_metric(nodes, n, "video_id", "views").select("node"))
    return compute_hop_distances(sources, nodes, edges).select("video_id", "hops")


def detect_video_communities(videos: DataFrame) -> DataFrame:
    """Return each video's declared ``category`` and link ``community``, labelled by its smallest video id.

    ``size`` is the community's video count, ``main_category`` is its most common category and
    ``purity`` is that category's share of its videos. ``agrees`` is false when the video's declared
    category differs from ``main_category``.
    """
    members = materialize(detect_communities(*build_link_graph(videos, "category")))
    communities = (
        members.groupBy("community", "category")
        .agg(count("*").alias("videos"), F.min("video_id").alias("name"))
        .groupBy("community")
        .agg(
            F.min("name").alias("name"),
            F.sum("videos").alias("size"),
            expr("min(struct(-videos, category)).category").alias("main_category"),
            expr("max(videos) / sum(videos)").alias("purity"),
        )
    )
    return (
        salted_join(members, communities, "community")
        .selectExpr(
            "video_id",
            "category",
            "name AS community",
            "size",
            "main_category",
            "purity",
        )
        .withColumn("agrees", col("category") == col("main_category"))
    )


def count_video_triangles(videos: DataFrame) -> DataFrame:
    """Return each video's ``neighbours`` and ``triangles`` counts and its local ``clustering`` coefficient."""
    return count_triangles(*build_link_graph(videos)).selectExpr(
        "video_id",
        "neighbours",
        "triangles",
        "try_divide(2 * triangles, neighbours * (neighbours - 1D)) AS clustering",
    )


def compute_video_recommendations(videos: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return each video's top ``n`` co-cited videos, excluding those it already links to.

    ``together`` is the co-citation count and ``similarity`` is the Jaccard similarity of the two videos' inlinks.
    Pairs are generated only within one record's related list, never among the videos that link to a hub.
    """
    return find_cocited_nodes(
        *build_link_graph(videos), "video_id", n
    ).withColumnRenamed("suggested", "suggested_id")


def _explode_video_ids(videos: DataFrame) -> DataFrame:
    """Explode each video into one row for its own ``id`` and one per linked id, the latter flagged by ``is_link``."""
    ids = posexplode(array_prepend(extract_related_ids(), col("video_id"))).alias(
        "place", "id"
    )
    return videos.select("uploader", "category", ids).withColumn(
        "is_link", col("place") > 0
    )
