"""Quarantine invalid input instead of failing the job or dropping records.

Parsers return *checked* rows: every input row, plus three columns that are null for valid rows.
``reason`` explains the rejection, ``item`` locates the record and ``content`` holds its original content.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when

from tallymill.scratch import materialize

REJECTION_COLUMNS = ("item", "reason", "content")


def mark_rejects(
    df: DataFrame, reason: Column, item: Column, content: Column
) -> DataFrame:
    """Add the rejection columns, marking rows with a non-null ``reason`` as rejected."""
    is_rejected = col("reason").isNotNull()
    detail_cols = {
        "item": when(is_rejected, item),
        "content": when(is_rejected, content),
    }
    return df.withColumn("reason", reason).withColumns(detail_cols)


def accepted(checked_df: DataFrame) -> DataFrame:
    """Return the valid rows without the rejection columns."""
    return checked_df.filter("reason IS NULL").drop(*REJECTION_COLUMNS)


def rejected(checked_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return the item, reason, content and any ``extra_cols`` of the rejected rows."""
    return checked_df.filter("reason IS NOT NULL").select(
        *REJECTION_COLUMNS, *extra_cols
    )


def aggregate_with_rejects(
    checked_df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Count valid rows per key as ``records`` and compute any extra ``aggregates``, preserving rejected rows.

    Each distinct rejected row forms its own group, so the result also consists of checked rows.
    It is materialized so that a job gets both its report and its rejects from one scan of the input.
    """
    return materialize(
        checked_df.groupBy(*keys, *REJECTION_COLUMNS).agg(
            count("*").alias("records"), *aggregates
        )
    )
