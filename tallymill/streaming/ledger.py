"""Track a topic's offset ranges by arrival time while processing its backlog in bounded micro-batches."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit, zeroifnull

from tallymill.functions.clock import batch_id
from tallymill.sinks.keyed import TableSpec
from tallymill.sources.streams import stream_messages
from tallymill.streaming.runner import AVAILABLE_NOW, Pace, run_in_bounded_batches

log = logging.getLogger(__name__)

MAX_ROWS = 100_000_000
# "added" is the row count from the latest micro-batch that updated this batch and shard.
LEDGER = TableSpec(
    "batch_id bigint, shard_id bigint, first_offset bigint, last_offset bigint, rows_read bigint, added bigint",
    keys=("batch_id", "shard_id"),
)
DELIVERIES = TableSpec("delivery string, rows_read bigint", keys=("delivery",))


def keep_offset_ledger(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_rows: int = MAX_ROWS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Record the offset range and row count per shard and two-second batch, at most ``max_rows`` rows at a time.

    Under ``target``, ``ledger`` holds the ranges and ``deliveries`` the row count of each micro-batch. Returns the
    ledger with a per-shard running total, ``rows_so_far``, which is not stored because a late row changes all later totals.
    """
    ledger = LEDGER.at(spark, f"{target}/ledger")
    metrics_table = DELIVERIES.at(spark, f"{target}/deliveries")
    update_exprs = {
        "first_offset": least("first_offset", "stored.first_offset"),
        "last_offset": greatest("last_offset", "stored.last_offset"),
        "rows_read": col("added") + zeroifnull("stored.rows_read"),
    }

    def process_micro_batch(offsets: DataFrame, commit_id: str) -> None:
        ranges = offsets.groupBy(*ledger.keys).agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count("*").alias("added"),
        )
        with ledger.matched(ranges) as matched_ranges:
            upserted = ledger.upsert(
                matched_ranges.withColumns(update_exprs), commit_id
            )
        metrics = upserted.agg(
            lit(commit_id).alias("delivery"),
            expr("coalesce(sum(added), 0) AS rows_read"),
        )
        log.info(
            "delivery %s read %d rows",
            *metrics_table.upsert(metrics, commit_id).first(),
        )

    messages = stream_messages(spark, source, pace)
    offsets = messages.select(
        batch_id(col("arrived_at")).alias("batch_id"), "shard_id", "msg_offset"
    )
    run_in_bounded_batches(offsets, checkpoint, pace, max_rows, process_micro_batch)
    ledger.create_if_missing()
    running_total = F.sum("rows_read").over(
        Window.partitionBy("shard_id").orderBy("batch_id")
    )
    return ledger.read().drop("added").withColumn("rows_so_far", running_total)
