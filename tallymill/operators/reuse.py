"""Helpers that avoid recomputing expressions and DataFrames."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from tallymill.session import pin_shuffle_partitions


def with_column_evaluated_once(
    rows: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    After ``withColumn``, Catalyst inlines the expression into every filter that references the
    column. Exploding a single-element array prevents this, as the generator blocks predicate pushdown.
    """
    return rows.select("*", explode(array(expression)).alias(name))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from their lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_by(rows: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Cache ``rows`` partitioned and sorted, so joins on ``keys`` in the block do not shuffle or sort them again."""
    with pin_shuffle_partitions(rows.sparkSession), cached(
        rows.repartition(*keys).sortWithinPartitions(*keys)
    ) as partitioned_df:
        yield partitioned_df.hint("merge")
