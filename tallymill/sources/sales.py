"""Sales from a wide-column receipts table with row key ``date#store#receipt`` and the amount in ``cf:sales``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    lit,
    max_by,
    substring_index,
    when,
)

from tallymill.functions.numbers import parse_integer
from tallymill.operators.cells import CELL_KEY, get_latest_value
from tallymill.operators.rejects import mark_rejects
from tallymill.sinks.keyed import TableSpec
from tallymill.sources.tables import CELLS_SCHEMA

FAMILY = "cf"
SALES = "sales"
KEY_SEPARATOR = "#"


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read cells from a Parquet table with one row per version, or from a keyed table of merged logs."""
    return TableSpec(CELLS_SCHEMA, keys=CELL_KEY).read(spark, path)


def sale_date() -> Column:
    """Extract the date, the first component of the row key, as an unparsed string."""
    return substring_index("row_key", KEY_SEPARATOR, 1)


def store() -> Column:
    """Extract the store, the second component of the row key, or an empty string if it is missing."""
    # split_part would compile a regular expression for every row.
    key_prefix = substring_index(
        concat("row_key", lit(KEY_SEPARATOR)), KEY_SEPARATOR, 2
    )
    return substring_index(key_prefix, KEY_SEPARATOR, -1)


def extract_sale_versions(cells_df: DataFrame) -> DataFrame:
    """Return all versions of dated sales cells, adding ``sale_date`` and ``amount`` (null if not an integer)."""
    sales_df = cells_df.filter((col("family") == FAMILY) & (col("qualifier") == SALES))
    parsed_df = sales_df.withColumns(
        {"sale_date": sale_date(), "amount": parse_integer(col("value"))}
    )
    return parsed_df.filter("sale_date != ''")


def get_current_sales(cells_df: DataFrame, recency: str = "version") -> DataFrame:
    """Return ``row_key``, ``sale_date`` and ``amount`` for each receipt whose latest sales cell is an integer.

    If the latest value is not an integer, the sale is dropped with no fallback to an older version.
    """
    latest_df = (
        extract_sale_versions(cells_df)
        .groupBy("row_key")
        .agg(max_by("amount", recency).alias("amount"))
    )
    return latest_df.filter("amount IS NOT NULL").select(
        "row_key", sale_date().alias("sale_date"), "amount"
    )


def validate_sales_rows(cells_df: DataFrame) -> DataFrame:
    """Like ``get_current_sales``, but flag the family's other rows as ``empty_date``, ``no_sales`` or ``bad_sales``."""
    receipts_df = (
        cells_df.filter(col("family") == FAMILY)
        .groupBy("row_key")
        .agg(
            get_latest_value(SALES).alias("raw_amount"),
            bool_or(col("qualifier") == SALES).alias("has_sales"),
        )
        .withColumns(
            {"sale_date": sale_date(), "amount": parse_integer(col("raw_amount"))}
        )
    )
    reason = (
        when(col("sale_date") == "", "empty_date")
        .when(~col("has_sales"), "no_sales")
        .when(col("amount").isNull(), "bad_sales")
    )
    return mark_rejects(receipts_df, reason, col("row_key"), col("raw_amount")).drop(
        "raw_amount", "has_sales"
    )
