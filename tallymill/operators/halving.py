"""The halving average: an exponential moving average (EMA) with alpha = 0.5, seeded with the first value.

The update ``(average + value) / 2`` is affine, and so is any sequence of updates: it halves the previous average
once per step and adds an offset, stored as ``pull``. Segments can therefore be summarized independently and
composed in order, without truncating the series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    expr,
    floor,
    lit,
    row_number,
    spark_partition_id,
    when,
)

# A 64-bit value can be doubled this many times without overflowing a double.
RESCALE_INTERVAL = 896


def with_halving_average(
    df: DataFrame, keys: Sequence[str], order_by: str, value_col: str, output_col: str
) -> DataFrame:
    """Add each key's running halving average as ``output_col``.

    Scaling by 2**step turns the recurrence into a running sum. Powers of two scale doubles exactly,
    so a window matches a sequential loop. To avoid overflow, the sum is computed in blocks, each seeded
    with the average carried over from all preceding blocks.

    Each key is sorted in a single task, so pass a series with one row per time bucket, not raw events.
    """
    step = col("_step")
    position = step % RESCALE_INTERVAL
    scaled_value = col(value_col) * F.pow(2.0, position + (step == 0).cast("int"))
    block_window = Window.partitionBy(*keys, floor(step / RESCALE_INTERVAL)).orderBy(
        step
    )
    prior_starts_window = (
        Window.partitionBy(*keys, position == 0)
        .orderBy(step)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    block_offset = (
        F.sum(scaled_value).over(
            block_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        / 2.0**RESCALE_INTERVAL
    )
    prior_offsets = collect_list(when(position == 0, col("_pull"))).over(
        prior_starts_window
    )
    carried_average = aggregate(
        prior_offsets,
        lit(0.0),
        lambda acc, offset: acc / 2.0**RESCALE_INTERVAL + offset,
    )
    running_sum = F.sum(col("_carried") + scaled_value).over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn(
            "_step", row_number().over(Window.partitionBy(*keys).orderBy(order_by)) - 1
        )
        .withColumn("_pull", block_offset)
        .withColumn("_carried", carried_average)
        .withColumn(output_col, running_sum / F.pow(2.0, position + 1))
        .drop("_step", "_pull", "_carried")
    )


def compute_halving_summaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return each key's number of ``steps``, affine offset (``pull``) and ``average`` assuming no prior state.

    Rows are split into range partitions of similar size and summarized independently, so hot keys are safe.
    """
    partitioned_df = df.select(*keys, *order_by, value_col).repartitionByRange(
        *keys, *order_by
    )
    row_summary = {
        "steps": lit(1),
        "pull": col(value_col) / 2,
        "average": col(value_col).cast("double"),
    }
    partial_summaries = _merge_partial_summaries(
        partitioned_df.withColumns({**row_summary, "_slice": spark_partition_id()}),
        [*keys, "_slice"],
        order_by,
    )
    return _merge_partial_summaries(partial_summaries, keys, ["_slice"])


def apply_halving_decay(value: Column, steps: Column) -> Column:
    return value * F.pow(0.5, steps)


def _merge_partial_summaries(
    summaries: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    cumulative_steps = F.sum("steps").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_steps = F.sum("steps").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    positioned_df = summaries.withColumns(
        {
            "_is_first": cumulative_steps == col("steps"),
            "_later": total_steps - cumulative_steps,
        }
    )
    return positioned_df.groupBy(*keys).agg(
        F.sum("steps").alias("steps"),
        F.sum(apply_halving_decay(col("pull"), col("_later"))).alias("pull"),
        F.sum(
            apply_halving_decay(expr("if(_is_first, average, pull)"), col("_later"))
        ).alias("average"),
    )
