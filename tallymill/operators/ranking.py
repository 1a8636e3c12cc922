"""Top-n operators. Each keeps only n rows per input partition and group before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, row_number

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, n: int, order_by: SortOrder) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a 1-based ``rank`` as the first column."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_n_by_metric(
    df: DataFrame, n: int, label_col: str, metric_col: str
) -> DataFrame:
    """Return the ``n`` rows with the largest non-null ``metric_col``, breaking ties by ascending ``label_col``."""
    return top_n(
        df.filter(col(metric_col).isNotNull()), n, [desc(metric_col), label_col]
    )


def with_top_rank(df: DataFrame, n: int, label_col: str, metric_col: str) -> DataFrame:
    """Add ``top_rank``, which is set for the ``n`` rows selected by ``top_n_by_metric`` and null for the rest."""
    top_ranks = top_n_by_metric(df, n, label_col, metric_col).select(
        label_col, col("rank").alias("top_rank")
    )
    return df.join(broadcast(top_ranks), label_col, "left")


def top_distinct_scores(
    df: DataFrame, n: int, score_col: str, label_col: str
) -> DataFrame:
    """Return the ``n`` highest distinct scores, each with its maximum ``label_col`` value."""
    return top_n(
        df.groupBy(score_col).agg(F.max(label_col).alias(label_col)),
        n,
        [desc(score_col)],
    )


def top_n_per_group(
    df: DataFrame, n: int, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark plans this filter as a partial ``WindowGroupLimit`` below the shuffle (for ``n`` up to
    1,000 by default), so even a skewed group shuffles only ``n`` rows from each input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key, ordering by ``recency_cols`` descending with nulls last.

    As in ``top_n_per_group``, each input partition shuffles only one row per key.
    """
    recency_window = Window.partitionBy(*keys).orderBy(*map(desc, recency_cols))
    return (
        df.withColumn("_place", row_number().over(recency_window))
        .filter("_place = 1")
        .drop("_place")
    )
