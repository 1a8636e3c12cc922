"""PageRank (Page, Brin, Motwani and Winograd, 1999) with a fixed number of iterations."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from tallymill.operators.reuse import cached_by
from tallymill.scratch import ScratchTable

_STEPS_PER_CHECKPOINT = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its ``score``. Scores sum to 1; dangling nodes distribute theirs to all nodes.

    An iteration propagates scores along edges and then adds the same teleport mass to every node,
    which depends on a global sum. To avoid waiting for that sum in each iteration, this propagates
    one unit of mass from every node, step by step. The scores are a weighted sum over the steps:
    the mass after ``k`` steps is weighted by the teleport mass from ``k`` iterations earlier.
    Edges are partitioned once, so each step needs a single shuffle.
    """
    num_nodes = nodes.count()
    node_mass = nodes.select("node", lit(1.0).alias(_mass_column_name(0)))
    checkpoints = [(node_mass, range(1))]
    mass_totals = [float(num_nodes)]

    # Self-loops transfer no mass, but carry each node's earlier columns through a step.
    out_degree = count("*").over(Window.partitionBy("src")) - 1
    edge_weight = when(expr("src = dst"), 0.0).otherwise(damping / out_degree)
    with cached_by(
        edges.union(nodes.select("node", "node")).withColumn("share", edge_weight),
        ["src"],
    ) as transitions:
        for first_step in range(1, iterations + 1, _STEPS_PER_CHECKPOINT):
            steps = range(
                first_step, min(first_step + _STEPS_PER_CHECKPOINT, iterations + 1)
            )
            checkpoint = ScratchTable(
                _propagate_mass(node_mass, transitions, steps),
                **{
                    _mass_column_name(step): F.sum(_mass_column_name(step))
                    for step in steps
                },
            )
            node_mass = checkpoint.rows
            checkpoints.append((node_mass, steps))
            mass_totals += [
                checkpoint.measured[_mass_column_name(step)] or 0.0 for step in steps
            ]

    teleport_masses = _compute_teleport_mass(mass_totals, max(num_nodes, 1))
    partial_scores = [
        checkpoint_df.select(
            "node",
            sum(
                col(_mass_column_name(step)) * teleport_masses[iterations - step]
                for step in steps
            ).alias("part"),
        )
        for checkpoint_df, steps in checkpoints
    ]
    return (
        reduce(DataFrame.union, partial_scores)
        .groupBy("node")
        .agg(F.sum("part").alias("score"))
    )


def _mass_column_name(step: int) -> str:
    return f"mass_{step}"


def _propagate_mass(
    node_mass: DataFrame, transitions: DataFrame, steps: range
) -> DataFrame:
    """Propagate mass along the edges, returning each ``node`` with one mass column per step in ``steps``."""
    for step in steps:
        previous_mass_cols = [
            expr(f"sum(if(src = dst, {name}, 0)) AS {name}")
            for name in map(_mass_column_name, range(steps.start, step))
        ]
        incoming_mass = expr(
            f"sum({_mass_column_name(step - 1)} * share) AS {_mass_column_name(step)}"
        )
        contributions = transitions.join(node_mass, expr("src = node"))
        node_mass = contributions.groupBy(expr("dst AS node")).agg(
            *previous_mass_cols, incoming_mass
        )
    return node_mass


def _compute_teleport_mass(mass_totals: list[float], num_nodes: int) -> list[float]:
    """Return the mass to add to each node, initially and in each iteration, so that the scores sum to 1."""
    teleport_masses: list[float] = []
    for iteration in range(len(mass_totals)):
        propagated_mass = sum(
            mass * mass_totals[iteration - past_iteration]
            for past_iteration, mass in enumerate(teleport_masses)
        )
        teleport_masses.append((1 - propagated_mass) / num_nodes)
    return teleport_masses
