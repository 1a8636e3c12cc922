"""Structured Streaming sources for files and topic messages."""

from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from tallymill.filesystem import Location
from tallymill.sinks.versions import is_live_file
from tallymill.sources.lines import with_file_metadata, parse_line_table_path
from tallymill.sources.tables import MESSAGES_SCHEMA

DELIVERY_BYTES_PER_CORE = 32 * 2**20


@dataclass(frozen=True)
class Pace:
    """Trigger mode and micro-batch size limits for a stream.

    By default a job processes the available data and stops. With ``follow`` it keeps running and polls every
    two seconds. Each micro-batch reads whole files: up to ``max_files`` if set, otherwise as many as fit in
    ``max_bytes``, whose default scales with the number of cores.
    """

    follow: bool = False
    max_files: int | None = None
    max_bytes: int | None = None

    def bytes_per_delivery(self, spark: SparkSession) -> int:
        return (
            self.max_bytes
            or DELIVERY_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )


def stream_table(
    spark: SparkSession, path: str, schema: str, pace: Pace = Pace()
) -> DataFrame:
    """Stream Parquet files as they land in a directory."""
    return (
        _build_file_reader(spark, pace)
        .schema(schema)
        .parquet(_resolve_watch_path(spark, path))
    )


def stream_lines(
    spark: SparkSession, path: str, table_schema: str, pace: Pace = Pace()
) -> DataFrame:
    """Stream a line table, or incoming text files as ``file_name`` and ``value``."""
    if table_path := parse_line_table_path(path):
        return stream_table(spark, table_path, table_schema, pace)
    text_df = _build_file_reader(spark, pace).text(
        _resolve_watch_path(spark, path), recursiveFileLookup=True
    )
    lines_df = with_file_metadata(text_df).select("file_name", "value")
    existing_entries = Location(spark, path).names()
    return (
        lines_df.filter(is_live_file(spark, path, col("file_name")))
        if existing_entries
        else lines_df
    )


def stream_messages(spark: SparkSession, source: str, pace: Pace = Pace()) -> DataFrame:
    """Stream topic messages with ``MESSAGES_SCHEMA``. Message keys are ignored.

    ``source`` is one of:

    * ``kafka://host:port/topic?option=value``, starting from the latest offsets unless an option
      overrides this. Requires the Spark Kafka connector on the classpath.
    * A path to Parquet files of captured messages.
    """
    parsed_url = urlsplit(source)
    if parsed_url.scheme == "kafka":
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**parse_kafka_options(source))
            .load()
        )
    return stream_table(spark, source, MESSAGES_SCHEMA, pace)


def parse_kafka_options(source: str, topic_option: str = "subscribe") -> dict[str, str]:
    """Parse a ``kafka://`` URL into connector options. Writers should set ``topic_option`` to ``topic``."""
    parsed_url = urlsplit(source)
    topic = parsed_url.path.strip("/")
    if not parsed_url.netloc or not topic:
        raise ValueError(f"expected kafka://host:port/topic, got {source!r}")
    return {
        "kafka.bootstrap.servers": parsed_url.netloc,
        topic_option: topic,
        **dict(parse_qsl(parsed_url.query)),
    }


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to ``MESSAGES_SCHEMA``.

    The record timestamp populates both ``arrived_at`` and ``sent_at``, so the topic should use ``LogAppendTime``.
    """
    return kafka_df.selectExpr(
        "CAST(partition AS bigint) AS shard_id",
        "offset AS msg_offset",
        "timestamp AS arrived_at",
        "timestamp AS sent_at",
        "CAST(value AS string) AS value",
    )


def _build_file_reader(spark: SparkSession, pace: Pace) -> DataStreamReader:
    if pace.max_files:
        return spark.readStream.option("maxFilesPerTrigger", pace.max_files)
    return spark.readStream.option("maxBytesPerTrigger", pace.bytes_per_delivery(spark))


def _resolve_watch_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a matching glob, since Spark can only watch directories and globs."""
    if not Location(spark, path).is_file():
        return path
    parent_dir, separator, file_name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{file_name}}}"
