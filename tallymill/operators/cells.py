"""Wide-column tables stored as one row per cell: ``row_key``, ``family``, ``qualifier`` and ``value``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct, when

CELL_KEY = ("row_key", "family", "qualifier")


def get_latest_value(qualifier: str) -> Column:
    """Aggregate a row's cells to the qualifier's value at its highest version, even if that value is null."""
    return max_by("value", when(col("qualifier") == qualifier, col("version")))


def pivot_column_family(
    cells: DataFrame, family: str, qualifiers: Sequence[str]
) -> DataFrame:
    """Pivot a column family to one row per key, with the latest value of each requested qualifier.

    The ``qualifiers`` and ``newest_version`` columns cover all of the row's cells in that family.
    Cells are first reduced to their latest version, so a row may have any number of versions and qualifiers.
    """
    latest_cells = (
        cells.filter(col("family") == family)
        .groupBy("row_key", "qualifier")
        .agg(
            max_by("value", "version").alias("value"), F.max("version").alias("version")
        )
    )
    return latest_cells.groupBy("row_key").agg(
        *[get_latest_value(qualifier).alias(qualifier) for qualifier in qualifiers],
        count("*").alias("qualifiers"),
        F.max("version").alias("newest_version"),
    )


def unpivot_to_cells(
    df: DataFrame, row_key: str, family: str, qualifiers: Mapping[str, Column]
) -> DataFrame:
    """Unpivot rows into cells of one column family, with one cell per non-null qualifier value."""
    qualifier_cols = [value.alias(qualifier) for qualifier, value in qualifiers.items()]
    wide_df = df.select(
        col(row_key).alias("row_key"), lit(family).alias("family"), *qualifier_cols
    )
    return wide_df.unpivot(
        ["row_key", "family"], list(qualifiers), "qualifier", "value"
    ).dropna(subset="value")


def union_cells_and_puts(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Union stored cells with a write log. For each cell, the row with the highest ``precedence`` is current.

    Versions are compared first. On a tie the later put wins, and any put overrides a stored
    cell, whose ``put_id`` is null.
    """
    return cells.unionByName(puts, allowMissingColumns=True).withColumn(
        "precedence", struct("version", "put_id")
    )


def resolve_put_conflicts(joined_puts: DataFrame) -> DataFrame:
    """Return the puts that change their cell, with the upsert ``outcome``.

    Expects one put per cell, joined to its ``stored`` cell (null if there is none). A put wins unless its
    version is older. A cell inserted by a put stays ``inserted`` when later puts update it.
    """
    outcome = expr(
        "if(stored IS NULL OR stored.outcome = 'inserted', 'inserted', 'updated')"
    )
    has_changed = "value IS DISTINCT FROM stored.value OR outcome != stored.outcome"
    should_apply = f"stored IS NULL OR version > stored.version OR version = stored.version AND ({has_changed})"
    return joined_puts.withColumn("outcome", outcome).filter(should_apply)
