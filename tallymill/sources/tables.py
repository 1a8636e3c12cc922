"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession

TEXT_LINES_SCHEMA = "line_id bigint, file_name string, value string"
VIDEO_LINES_SCHEMA = "line_id bigint, crawl_date date, value string"
USER_LINES_SCHEMA = "line_id bigint, value string"
CELLS_SCHEMA = (
    "row_key string, family string, qualifier string, version bigint, value string"
)
PUTS_SCHEMA = f"put_id bigint, {CELLS_SCHEMA}"
MESSAGES_SCHEMA = "shard_id bigint, msg_offset bigint, arrived_at timestamp, sent_at timestamp, value string"
DAY_CELLS_SCHEMA = "row_key string, family string, qualifier string, value bigint"
TOP_CELLS_SCHEMA = "row_key bigint, family string, qualifier string, value bigint"
AVERAGES_SCHEMA = "word string, count double"
DOCUMENTS_SCHEMA = "doc_id bigint, text string"

SCHEMAS = {
    "text_lines": TEXT_LINES_SCHEMA,
    "video_lines": VIDEO_LINES_SCHEMA,
    "user_lines": USER_LINES_SCHEMA,
    "old_user_lines": USER_LINES_SCHEMA,
    "sales_cells": CELLS_SCHEMA,
    "sales_puts": PUTS_SCHEMA,
    "topic_messages": MESSAGES_SCHEMA,
    "prior_day_cells": DAY_CELLS_SCHEMA,
    "prior_top_cells": TOP_CELLS_SCHEMA,
    "prior_averages": AVERAGES_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
