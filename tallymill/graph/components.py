"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from tallymill.operators.skew import SaltingPlan, salted_join
from tallymill.scratch import ScratchTable


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``nodes`` with the ID of their connected ``component``, ignoring edge direction.

    Each iteration merges every node into the node with the lowest hash among itself and its neighbours.
    The graph shrinks by a constant factor on average, so even a long chain needs few iterations, each
    cheaper than the last. Joins are salted in iterations that have a high-degree node.
    """
    mappings, previous_contracted = [], None
    for seed in count():
        mapping = ScratchTable(
            _find_min_neighbours(edges, seed), hub=expr("coalesce(max(degree), 0) + 1")
        )
        mappings.append(mapping)
        contracted = ScratchTable(_contract_edges(edges, mapping), edges=F.count("*"))
        if previous_contracted:
            previous_contracted.discard()
        previous_contracted = contracted
        edges = contracted.rows
        if not contracted.measured["edges"]:
            break

    # Compose the mappings from the smallest graph back to the largest, so the large tables are joined only once.
    components = mappings.pop().rows.select("node", "into")
    for mapping in reversed(mappings):
        joined = salted_join(
            mapping.rows,
            components.toDF("into", "end"),
            "into",
            "left",
            most_rows=mapping.measured["hub"],
        )
        components = joined.selectExpr("node", "coalesce(end, into) AS into")
    return (
        nodes.join(components, "node", "left")
        .withColumn("component", coalesce("into", "node"))
        .drop("into")
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours.

    The first iteration (seed 0) compares raw IDs instead, which collapses a star centred on its smallest node at once.
    """
    sort_key = f"xxhash64({seed}, {{}})".format if seed else str
    symmetric_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (node, neighbour)"
    )
    min_neighbours = symmetric_edges.groupBy("node").agg(
        expr(f"min_by(neighbour, {sort_key('neighbour')}) AS neighbour"),
        expr("count(*) AS degree"),
    )
    return min_neighbours.selectExpr(
        "node",
        f"if({sort_key('neighbour')} < {sort_key('node')}, neighbour, node) AS into",
        "degree",
    )


def _contract_edges(edges: DataFrame, mapping: ScratchTable) -> DataFrame:
    remapped_edges = edges
    for endpoint in ("src", "dst"):
        salting = SaltingPlan(edges, endpoint, most_rows=mapping.measured["hub"])
        remapped_edges = salting.join(
            salting.deal(remapped_edges),
            mapping.rows.selectExpr(f"node AS {endpoint}", f"into AS new_{endpoint}"),
        )
    non_loop_edges = remapped_edges.filter("new_src != new_dst")
    return non_loop_edges.selectExpr(
        "least(new_src, new_dst) AS src", "greatest(new_src, new_dst) AS dst"
    ).distinct()
