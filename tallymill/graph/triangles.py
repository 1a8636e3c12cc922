"""Exact triangle counting, with edges oriented from lower to higher degree (Suri and Vassilvitskii, 2011)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, collect_list, explode, expr

from tallymill.operators.skew import SaltingPlan, salted_join
from tallymill.scratch import ScratchTable, materialize


def count_triangles(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``nodes`` with their counts of ``neighbours`` and ``triangles``, ignoring edge direction.

    Each adjacency list holds only higher-degree neighbours. This bounds its length by the square root of twice
    the edge count, and hubs have the shortest lists. Each triangle is found once, from its lowest-ranked edge.
    """
    undirected_edges = materialize(
        edges.selectExpr("least(src, dst) AS a", "greatest(src, dst) AS b").distinct()
    )
    endpoint_counts = (
        undirected_edges.selectExpr("explode(array(a, b)) AS node")
        .groupBy("node")
        .count()
    )
    degrees = ScratchTable(endpoint_counts, hub=expr("coalesce(max(count), 0)"))
    max_degree = degrees.measured["hub"]
    edges_with_degrees = undirected_edges
    for endpoint in ("a", "b"):
        salting = SaltingPlan(undirected_edges, endpoint, most_rows=max_degree)
        edges_with_degrees = salting.join(
            salting.deal(edges_with_degrees),
            degrees.rows.toDF(endpoint, f"{endpoint}_degree"),
        )
    oriented_edges = edges_with_degrees.selectExpr(
        "if(a_degree <= b_degree, a, b) AS low",
        "if(a_degree <= b_degree, b, a) AS high",
    )
    adjacency_lists = materialize(
        oriented_edges.groupBy("low").agg(collect_list("high").alias("above_low"))
    )

    paths = adjacency_lists.withColumn("middle", explode("above_low"))
    adjacency_pairs = salted_join(
        paths,
        adjacency_lists.toDF("middle", "above_middle"),
        "middle",
        most_rows=max_degree,
    )
    triangles = adjacency_pairs.select(
        "low",
        "middle",
        explode(array_intersect("above_low", "above_middle")).alias("high"),
    )
    triangle_counts = (
        triangles.selectExpr("explode(array(low, middle, high)) AS node")
        .groupBy("node")
        .count()
    )
    return (
        nodes.join(degrees.rows.toDF("node", "neighbours"), "node", "left")
        .join(triangle_counts.toDF("node", "triangles"), "node", "left")
        .fillna(0, ["neighbours", "triangles"])
    )
