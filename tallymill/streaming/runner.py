"""Helpers for starting streaming queries and awaiting their termination.

A *micro-batch* (``delivery`` in table schemas and logs) is Spark's unit of stream processing. A *batch* is a
two-second arrival-time window that some results are grouped by, independent of micro-batch boundaries.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallymill.functions.clock import BATCH_SECONDS
from tallymill.session import default_settings, pin_shuffle_partitions
from tallymill.sinks.keyed import KeyedTable
from tallymill.sources.streams import Pace, stream_table

_ROWS_PER_STAGED_FILE = 1_000_000
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
STATE_STORE_CONF = {
    # State grows with the number of keys, so store it off-heap and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    # Counting state rows for the progress report would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}

AVAILABLE_NOW = Pace()


def build_batch_writer(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, str], object]
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` with each micro-batch's new or updated rows and a commit ID stable across replays."""

    def process_micro_batch(df: DataFrame, epoch_id: int) -> None:
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(df, f"{query_id}-{epoch_id}")

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_micro_batch)
    )


def build_update_writer(
    aggregated_stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame], object],
) -> DataStreamWriter:
    """Build a writer that passes the updated rows of a streaming aggregation to ``handler``.

    No commit ID is passed: writing these rows is idempotent, and Spark commits its state only if they are read.
    """
    return build_batch_writer(aggregated_stream, checkpoint, lambda df, _: handler(df))


def build_append_writer(
    stream: DataFrame, checkpoint: str, path: str
) -> DataStreamWriter:
    """Build a writer that appends every row to a Parquet table exactly once."""
    return stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint
    )


def run(spark: SparkSession, trigger_config: Pace, *writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until all terminate. If one fails, stop the others and raise."""
    trigger_options = (
        {"processingTime": f"{BATCH_SECONDS} seconds"}
        if trigger_config.follow
        else {"availableNow": True}
    )
    queries = []
    try:
        with default_settings(spark, STATE_STORE_CONF), pin_shuffle_partitions(spark):
            for writer in writers:
                queries.append(writer.trigger(**trigger_options).start())
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def run_streams_into_table(
    spark: SparkSession,
    table: KeyedTable,
    trigger_config: Pace,
    *writers: DataStreamWriter,
) -> DataFrame:
    """Run queries that write to ``table`` and return its contents. The table is created even if there is no input."""
    run(spark, trigger_config, *writers)
    table.create_if_missing()
    return table.read()


def run_in_bounded_batches(
    stream: DataFrame,
    checkpoint: str,
    trigger_config: Pace,
    max_rows: int,
    handler: Callable[[DataFrame, str], object],
) -> None:
    """Like ``build_batch_writer`` plus ``run``, but cap each micro-batch at ``max_rows`` rows regardless of source file size.

    A stateless, shuffle-free staging query first splits the input into small files under ``checkpoint``.
    """
    if max_rows < 1:
        raise ValueError(f"a delivery cannot be bounded by {max_rows} rows")
    spark = stream.sparkSession
    staging_path = f"{checkpoint}/staged"
    files_per_trigger = math.ceil(max_rows / _ROWS_PER_STAGED_FILE)
    staging_writer = build_append_writer(
        stream, f"{checkpoint}/staging", staging_path
    ).option("maxRecordsPerFile", max_rows // files_per_trigger)
    # The staging query's file sink metadata log must exist before the downstream query starts.
    run(spark, AVAILABLE_NOW, staging_writer)
    staged_stream = stream_table(
        spark, staging_path, stream.schema.toDDL(), Pace(max_files=files_per_trigger)
    )
    run(
        spark,
        trigger_config,
        build_batch_writer(staged_stream, f"{checkpoint}/progress", handler),
        *[staging_writer] * trigger_config.follow,
    )
