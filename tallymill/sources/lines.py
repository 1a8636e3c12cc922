"""Readers for raw lines stored in text files or a Parquet table.

A path is a line table if it ends in ``.parquet`` or has the form ``parquet:<location>``. Any other path is read as a
text file, directory or glob, where Parquet data raises an error. For versioned output, only the live version is read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_substr,
    struct,
    when,
)

from tallymill.operators.running import with_running_totals
from tallymill.scratch import materialize
from tallymill.sinks.versions import is_live_file

_TABLE_PREFIX = "parquet:"
_LAST_DATE_PATTERN = r"\d{4}-\d\d-\d\d(?!.*\d{4}-\d\d-\d\d)"
# The Parquet magic number, followed by the first header byte.
_PARQUET_MAGIC = "PAR1\x15"
_SPLIT_CONF_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.files.openCostInBytes",
)


def parse_line_table_path(location: str) -> str | None:
    """Return the line table path for ``location``, or None if it refers to text input."""
    is_table = location.startswith(_TABLE_PREFIX) or location.rstrip("/").endswith(
        ".parquet"
    )
    return location.removeprefix(_TABLE_PREFIX) if is_table else None


def read_lines(spark: SparkSession, path: str, table_schema: str) -> DataFrame:
    """Read a line table, or text as ``file_name``, ``value`` and ``crawl_date`` (the last yyyy-MM-dd in its path)."""
    if table_path := parse_line_table_path(path):
        return spark.read.schema(table_schema).parquet(table_path)
    return _read_text(spark, path).drop("split_start")


def read_ordered_lines(spark: SparkSession, path: str, table_schema: str) -> DataFrame:
    """Like ``read_lines``, but with a sortable ``line_id`` for last-write-wins jobs. Uses a single scan.

    For text input, ``line_id`` is a struct that sorts by file name, then by position within the file.
    """
    return (
        read_lines(spark, path, table_schema)
        if parse_line_table_path(path)
        else with_ordered_line_id(_read_text(spark, path))
    )


def read_numbered_lines(spark: SparkSession, path: str, table_schema: str) -> DataFrame:
    """Like ``read_ordered_lines``, but text input gets a sequential ``line_id`` starting at 1.

    An initial scan counts the lines per split, and only those counts are sorted and materialized. The files are
    read in a separate session so that both scans use the same splits even if executors are added or removed.
    """
    if parse_line_table_path(path):
        return read_lines(spark, path, table_schema)
    scan_session = spark.newSession()
    split_keys = ["file_name", "split_start"]
    scan_session.conf.set(
        "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    )
    for conf_key in _SPLIT_CONF_KEYS:
        scan_session.conf.set(conf_key, spark.conf.get(conf_key))

    lines_df = _read_text(scan_session, path).withColumn(
        "serial", monotonically_increasing_id()
    )
    splits_df = materialize(
        lines_df.groupBy(*split_keys).agg(
            count("*").alias("size"), F.max("serial").alias("last_serial")
        )
    )
    cumulative_df = with_running_totals(splits_df, split_keys, {"lines": col("size")})
    offsets_df = materialize(
        cumulative_df.selectExpr(*split_keys, "lines_so_far - last_serial AS shift"),
        spark,
    )
    return offsets_df.join(lines_df, split_keys).selectExpr(
        "serial + shift AS line_id", "file_name", "crawl_date", "value"
    )


def get_line_origin(lines_df: DataFrame) -> Column:
    """Return a string column identifying each line's source: its numeric ``line_id``, or else its file name."""
    return (
        col("line_id").cast("string")
        if ("line_id", "bigint") in lines_df.dtypes
        else col("file_name")
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add ``file_name``, ``split_start`` and ``crawl_date`` to the output of Spark's text reader."""
    path = col("_metadata.file_path")
    error_msg = concat(
        path, lit(f" is Parquet, not text; give its table as {_TABLE_PREFIX}<location>")
    )
    value = when(
        col("value").startswith(_PARQUET_MAGIC), raise_error(error_msg)
    ).otherwise(col("value"))
    return text_df.select(
        path.alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        regexp_substr(path, lit(_LAST_DATE_PATTERN))
        .try_cast("date")
        .alias("crawl_date"),
        value.alias("value"),
    )


def with_ordered_line_id(text_df: DataFrame) -> DataFrame:
    """Add a ``line_id`` that sorts by file and line position to the output of ``with_file_metadata``."""
    sort_key = struct(
        "file_name", "split_start", monotonically_increasing_id().alias("serial")
    )
    return text_df.withColumn("line_id", sort_key).drop("split_start")


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    text_df = spark.read.text(path, recursiveFileLookup=True)
    return with_file_metadata(
        text_df.filter(is_live_file(spark, path, col("_metadata.file_path")))
    )
