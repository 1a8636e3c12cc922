"""Prepare stored tables for backfilling in size-limited micro-batches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.filesystem import Location, list_files
from tallymill.scratch import new_scratch_path
from tallymill.sources.messages import ARRIVAL_ORDER
from tallymill.sources.streams import Pace
from tallymill.sources.tables import MESSAGES_SCHEMA, SCHEMAS, table_path

FILE_BYTES = 128 * 2**20
_FILES_PER_TRIGGER = 2


def sort_capture(
    spark: SparkSession, source: str, output: str, least_files: int = 8
) -> DataFrame:
    """Copy captured messages to a new directory, range-partitioned so that each file covers its own time range.

    This is only an optimization and does not affect any job's result. A micro-batch of such files touches few
    message batches, so the exponential decay jobs have little to recompute.
    """
    num_files = max(least_files, math.ceil(Location(spark, source).size() / FILE_BYTES))
    spark.read.schema(MESSAGES_SCHEMA).parquet(source).repartitionByRange(
        num_files, *ARRIVAL_ORDER
    ).write.parquet(output)
    return spark.read.schema(MESSAGES_SCHEMA).parquet(output)


def prepare_stream_source(
    spark: SparkSession, data_dir: str, table: str, order_by: Sequence[str] = ()
) -> str:
    """Return a path from which a known table can be streamed within the default micro-batch size limit.

    Micro-batches read whole files, so a table with an oversized file is first copied into smaller files. A table
    is also copied if it spans several micro-batches and is cheaper to process in ``order_by`` order.
    """
    path = table_path(data_dir, table)
    max_batch_bytes = Pace().bytes_per_delivery(spark)
    table_bytes = Location(spark, path).size()
    if (
        table_bytes <= max_batch_bytes
        or not order_by
        and list_files(spark, path).agg(F.max("length")).first()[0] <= max_batch_bytes
    ):
        return path
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    staging_path = new_scratch_path(spark)
    num_files = math.ceil(
        table_bytes / min(FILE_BYTES, max_batch_bytes / _FILES_PER_TRIGGER)
    )
    (
        df.repartitionByRange(num_files, *order_by)
        if order_by
        else df.repartition(num_files)
    ).write.parquet(staging_path)
    return staging_path
