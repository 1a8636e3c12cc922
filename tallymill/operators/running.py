"""Distributed running totals for groups too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from tallymill.operators.ranking import SortOrder
from tallymill.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    amounts: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total ``<name>_so_far`` and a group total ``<name>_in_all`` for each named amount.

    Groups are defined by the ``within`` columns, and ``order_by`` must have no ties within a group.
    A plain window would sort a whole group in one task. Instead, rows are split into range partitions
    of similar size, summed independently, and offset by the subtotals of the preceding partitions.
    The partitions are materialized because Spark derives their boundaries from a random sample.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = [*within, "_slice"]

    group_window = Window.partitionBy(*within)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals = partitioned_df.groupBy(*partition_keys).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    partition_offsets = partition_totals.select(
        *partition_keys,
        *[
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(f"{name}_so_far")
            for name in amounts
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_in_all") for name in amounts],
    )

    partition_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + F.sum(amount).over(partition_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned_df.join(partition_offsets, partition_keys)
        .withColumns(running_totals)
        .drop("_slice")
    )
