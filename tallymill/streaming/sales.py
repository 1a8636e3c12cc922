"""Incrementally update daily sales from a stream of cell versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, raise_error

from tallymill.sinks.keyed import TableSpec
from tallymill.sources.sales import sale_date, extract_sale_versions
from tallymill.sources.streams import stream_table
from tallymill.sources.tables import CELLS_SCHEMA
from tallymill.streaming.corrections import add_to_totals, record_latest
from tallymill.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    build_batch_writer,
    run_streams_into_table,
)

# Totals use a wider type than amounts, so a bad amount cannot overflow and fail the stream before it is corrected.
DAILY_SALES = TableSpec(
    "sale_date string, total decimal(30, 0), receipts bigint", keys=("sale_date",)
)
RECEIPTS = TableSpec(
    "row_key string, version bigint, amount bigint, previous bigint", keys=("row_key",)
)


def track_daily_sales(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily sales totals and receipt counts from cell versions that may arrive out of order.

    Under ``target``, ``dates`` holds the exact sums and ``receipts`` the latest amount of each receipt.
    The returned totals are cast to ``bigint``. Reading one that overflows raises an error, as in the batch jobs.
    """
    receipts_table = RECEIPTS.at(spark, f"{target}/receipts")
    sales_table = DAILY_SALES.at(spark, f"{target}/dates")

    def process_micro_batch(versions: DataFrame, commit_id: str) -> None:
        changes = record_latest(
            receipts_table, versions, ["version"], "amount", commit_id
        )
        deltas = changes.filter("amount IS DISTINCT FROM previous").select(
            sale_date().alias("sale_date"),
            expr(
                "CAST(coalesce(amount, 0) AS decimal(20, 0)) - coalesce(previous, 0)"
            ).alias("total"),
            expr("int(amount IS NOT NULL) - int(previous IS NOT NULL)").alias(
                "receipts"
            ),
        )
        add_to_totals(sales_table, deltas, "receipts", commit_id)

    versions = extract_sale_versions(
        stream_table(spark, source, CELLS_SCHEMA, pace)
    ).select("row_key", "version", "amount")
    daily_sales = run_streams_into_table(
        spark,
        sales_table,
        pace,
        build_batch_writer(versions, checkpoint, process_micro_batch),
    )
    error_message = concat(
        lit("the total of "), "sale_date", lit(" does not fit 64 bits")
    )
    return daily_sales.withColumn(
        "total", coalesce(col("total").try_cast("bigint"), raise_error(error_message))
    )
