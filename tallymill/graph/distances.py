"""Multi-source shortest path distances in a directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    count,
    count_if,
    expr,
)

from tallymill.operators.reuse import cached_by
from tallymill.operators.skew import SaltingPlan
from tallymill.scratch import ScratchTable, new_scratch_path
from tallymill.sinks.keyed import TableSpec

_JUMPS_PER_PASS = 3
_EDGES_PER_PASS = 3
_DISTANCES_LAYOUT = TableSpec("node bigint, hops bigint", keys=("node",))


def compute_hop_distances(
    sources: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return ``nodes`` with the minimum ``hops`` from any ``node`` in ``sources``, or null if unreachable.

    Breadth-first search needs one shuffle per hop, and long chains make a graph very deep. Each edge
    is therefore first extended backwards for as long as it has a unique predecessor. The search then
    reaches a whole chain in one step from the junction at its start, without increasing the edge count.
    """
    shortcuts = _compress_chains(sources, edges)
    weighted_edges = edges.join(shortcuts, ["src", "dst"], "left").selectExpr(
        "coalesce(start, src) AS start", "dst", "coalesce(length, 1) AS length"
    )
    # Zero-length self-loops keep visited nodes in the frontier for the rest of the pass.
    self_loops = nodes.selectExpr("node", "node", "0")
    # A large tree rooted at a single junction can skew the join key.
    salting = SaltingPlan(shortcuts, "start")
    with cached_by(
        salting.deal(weighted_edges.union(self_loops)), salting.columns
    ) as partitioned_edges:
        return nodes.join(
            _compute_shortest_distances(sources, partitioned_edges, salting),
            "node",
            "left",
        )


def _find_chain_edges(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the edges with only one possible preceding edge on a shortest path, from ``start`` to ``second``.

    A shortest path never backtracks, so an edge's own reverse does not count as a predecessor.
    """
    low_in_degree_nodes = (
        edges.groupBy(col("dst").alias("node"))
        .agg(
            count("*").alias("ways_in"),
            array(F.min("src"), F.max("src")).alias("origins"),
        )
        .filter("ways_in <= 2")
        .join(sources, "node", "left_anti")
    )
    return (
        edges.join(low_in_degree_nodes.toDF("src", "ways_in", "origins"), "src")
        .withColumn("origins", array_distinct(array_remove("origins", col("dst"))))
        .filter("size(origins) = 1")
        .selectExpr(
            "src", "dst", "origins[0] AS start", "src AS second", "2L AS length"
        )
    )


def _compress_chains(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend the edges from ``_find_chain_edges`` back to the start of their chains by pointer jumping.

    Each pass multiplies the distance covered. A cycle has no start, so iteration also stops when a pass
    completes no additional path.
    """
    paths = ScratchTable(_find_chain_edges(sources, edges), growing=count("*"))
    num_paths = paths.measured["growing"]
    while paths.measured["growing"]:
        predecessors = paths.rows.selectExpr(
            "src AS start", "dst AS second", "struct(start, second, length) AS before"
        )
        extended_paths = paths.rows
        for _ in range(_JUMPS_PER_PASS):
            # All paths in a large tree eventually start with its root edge, which skews the join key.
            salting = SaltingPlan(extended_paths, "second", most_rows=num_paths)
            extended_paths = salting.join(
                salting.deal(extended_paths), predecessors, "left", also_on=["start"]
            ).selectExpr(
                "src",
                "dst",
                "coalesce(before.start, start) AS start",
                "coalesce(before.second, second) AS second",
                "length + coalesce(before.length - 1, 0) AS length",
                "before IS NOT NULL AS grew",
            )
        previous_paths = paths
        paths = ScratchTable(extended_paths, growing=count_if("grew"))
        previous_paths.discard()
        if paths.measured == previous_paths.measured:
            break
    return paths.rows.select("src", "dst", "start", "length")


def _compute_shortest_distances(
    sources: DataFrame, weighted_edges: DataFrame, salting: SaltingPlan
) -> DataFrame:
    """Compute shortest distances over edges weighted by ``length``.

    Each pass upserts only the nodes whose distance improved, and these form the next frontier.
    """
    distances = _DISTANCES_LAYOUT.at(
        sources.sparkSession, new_scratch_path(sources.sparkSession)
    )
    frontier = distances.upsert(sources.selectExpr("node", "0L AS hops"))
    while not frontier.isEmpty():
        for _ in range(_EDGES_PER_PASS):
            frontier_edges = salting.join(
                weighted_edges, frontier.toDF("start", "hops")
            )
            frontier = frontier_edges.groupBy("dst").agg(expr("min(hops + length)"))
        with distances.matched(frontier.toDF("node", "hops")) as candidates:
            frontier = distances.upsert(
                candidates.filter("stored IS NULL OR hops < stored.hops")
            )
    return distances.read().selectExpr("node", "int(hops) AS hops")
