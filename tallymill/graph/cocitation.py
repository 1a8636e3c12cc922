"""Co-citation recommendations (Small, 1973): two nodes are similar when the same nodes link to both."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, collect_list, expr, lit

from tallymill.operators.ranking import top_n_per_group
from tallymill.operators.running import with_running_totals
from tallymill.operators.skew import salted_join
from tallymill.scratch import ScratchTable, materialize

PAIRS_PER_TASK = 1_000_000
_PARTS_PER_TASK = 8
# A task that only replicates adjacency lists needs far less memory per pair than one that counts pairs.
_COUNTERS_PER_COPIER = 4
# Each node is packed into a single integer, its tag: (position in name order) * _PLACE + in-degree.
_PLACE = 1 << 32
_SIMILARITY = f"together / (tag % {_PLACE} + candidate % {_PLACE} - together)"


def find_cocited_nodes(
    nodes: DataFrame, edges: DataFrame, name: str, n: int
) -> DataFrame:
    """For each node, return the ``n`` most similar nodes that it does not link to, as ``suggested``.

    Nodes are identified by the unique ``name`` column. ``together`` is the number of nodes that link to both, and
    ``similarity`` is the Jaccard index of their in-neighbours. ``rank`` starts at 1, with ties broken by ascending
    name. Every pair in every adjacency list is counted, but pairs are never shuffled as rows: each list is sent to
    its members as an array, and pairs are generated and ranked within the receiving partition.
    """
    in_degrees = (
        edges.groupBy(col("dst").alias("node"))
        .count()
        .join(nodes.select("node", name), "node")
    )
    numbered = with_running_totals(in_degrees, [name], {"place": lit(1)})
    tags = materialize(
        numbered.select("node", name, expr(f"place_so_far * {_PLACE} + count AS tag"))
    )

    order_by = [expr(_SIMILARITY).desc(), "candidate"]
    candidates = (
        _build_cocitation_lists(edges, tags.drop(name))
        .selectExpr("tag", "part", "is_own", "explode(listed) AS candidate")
        .groupBy("tag", "part", "candidate")
        .agg(expr("count(*) AS together"), expr("bool_or(is_own) AS is_linked"))
        .filter("NOT is_linked")
    )
    partial_top_n = materialize(
        top_n_per_group(candidates, n, ["tag", "part"], order_by).select(
            "tag", "candidate", "together"
        )
    )
    names = tags.select("tag", name)
    top_n = top_n_per_group(
        salted_join(partial_top_n, names.toDF("candidate", "suggested"), "candidate"),
        n,
        ["tag"],
        order_by,
    )
    return top_n.join(names, "tag").select(
        name, "rank", "suggested", "together", expr(f"{_SIMILARITY} AS similarity")
    )


def _build_cocitation_lists(edges: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row per ``tag`` and adjacency list containing it, with the list's other members in ``listed``.

    Rows flagged ``is_own`` hold the node's own out-links instead. The partition count scales with the number of
    pairs. A high-degree node's candidates are hashed into several buckets. A given candidate always maps to the
    same bucket (``part``), so its count is complete within that bucket.
    """
    edges_by_src = salted_join(edges, tags.toDF("dst", "tag"), "dst").groupBy(
        col("src").alias("node")
    )
    adjacency_lists = ScratchTable(
        edges_by_src.agg(collect_list("tag").alias("listed"))
        .join(tags.toDF("node", "owner"), "node", "left")
        .drop("node"),
        links=expr("sum(size(listed))"),
        pairs=expr("sum(bigint(size(listed)) * size(listed))"),
    )
    num_pairs = adjacency_lists.measured["pairs"] or 1
    buckets_per_inlink = (
        num_pairs
        / (adjacency_lists.measured["links"] or 1)
        * _PARTS_PER_TASK
        / PAIRS_PER_TASK
    )
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    num_tasks = math.ceil(num_pairs / PAIRS_PER_TASK)

    single_bucket_expr = "array(named_struct('part', 0L, 'listed', listed))"
    hash_buckets_expr = """transform(
        array_distinct(transform(listed, other -> pmod(xxhash64(other), parts))),
        part -> named_struct('part', part, 'listed', filter(listed, other -> pmod(xxhash64(other), parts) = part)))"""
    return (
        adjacency_lists.rows.repartition(
            max(num_cores, num_tasks // _COUNTERS_PER_COPIER)
        )
        .selectExpr(
            "listed", "posexplode(array_prepend(listed, owner)) AS (place, tag)"
        )
        .filter("tag IS NOT NULL")
        .selectExpr("tag", "place = 0 AS is_own", "array_remove(listed, tag) AS listed")
        .withColumn("parts", ceil(col("tag") % _PLACE * buckets_per_inlink))
        .selectExpr(
            "tag",
            "is_own",
            f"inline(if(parts = 1, {single_bucket_expr}, {hash_buckets_expr}))",
        )
        .repartition(max(num_cores, num_tasks), "tag", "part")
    )
