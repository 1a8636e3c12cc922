"""Jobs over a wide-column table of receipts. All of them can read the table maintained by ``merge_puts``."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymill.analytics.sales import compute_totals_by_date
from tallymill.jobs.together import run_concurrently
from tallymill.operators.cells import (
    CELL_KEY,
    unpivot_to_cells,
    resolve_put_conflicts,
    union_cells_and_puts,
)
from tallymill.operators.ranking import latest_per_key
from tallymill.operators.rejects import accepted, aggregate_with_rejects
from tallymill.scratch import materialize
from tallymill.sinks.keyed import KeyedTable, TableSpec
from tallymill.sinks.quarantine import write_rejects
from tallymill.sources.sales import (
    FAMILY,
    validate_sales_rows,
    get_current_sales,
    read_cells,
    sale_date,
    extract_sale_versions,
)
from tallymill.sources.tables import CELLS_SCHEMA, DAY_CELLS_SCHEMA, PUTS_SCHEMA

SUM = "sum"
SUM_CELLS = TableSpec(DAY_CELLS_SCHEMA, keys=CELL_KEY)
MERGED_CELLS = TableSpec(f"{CELLS_SCHEMA}, outcome string", keys=CELL_KEY)
DAILY_TOTALS = TableSpec("sale_date string, total bigint", keys=("sale_date",))

# Maximum number of affected dates to push down as key-prefix filters, which let the scan skip row groups.
MOST_PREFIX_FILTERS = 64


def sum_sales(
    spark: SparkSession, source: str, target: str, rejects: str, initial: str = ""
) -> DataFrame:
    """Sum current sales per date and upsert the sums as ``cf:sum`` cells.

    Other cells in the target are preserved. A missing target is initialized from the table ``initial``, if given.
    """
    cells = read_cells(spark, source)
    table = SUM_CELLS.at(spark, target, initial)
    _upsert_sums(cells, table, rejects)
    return table.read()


def merge_puts(spark: SparkSession, source: str, puts: str, target: str) -> DataFrame:
    """Merge a change log into a keyed cell table, writing only the changed cells.

    A missing target is initialized from the latest cells in ``source``, which is not read otherwise. A cell's
    ``outcome`` records whether the logs applied so far have ``inserted``, ``updated`` or ``kept`` it.
    """
    change_log = spark.read.schema(PUTS_SCHEMA).parquet(puts)
    table = MERGED_CELLS.at(spark, target)
    if not table.exists():
        latest_cells = latest_per_key(read_cells(spark, source), CELL_KEY, ["version"])
        table.replace(latest_cells.withColumn("outcome", lit("kept")))
    _merge_change_log(table, change_log)
    return table.read()


def merge_and_sum(
    spark: SparkSession,
    logs: Sequence[str],
    sales: str,
    daily: str,
    rejects: str,
    initial_sales: str = "",
    initial_daily: str = "",
) -> DataFrame:
    """Merge change logs into the sales table, oldest first, then aggregate it into the daily table.

    Each step reads the previous step's stored output, and an interrupted run is safe to retry. Missing tables are
    copied from the initial ones. Returns every stored sum, and whether this run ``refreshed`` it.
    """
    for log_path in logs:
        merge_puts(spark, initial_sales or sales, log_path, sales)
    upserted_sums = _upsert_sums(
        read_cells(spark, sales), SUM_CELLS.at(spark, daily, initial_daily), rejects
    )
    refreshed_dates = upserted_sums.selectExpr(
        "row_key AS sale_date", "true AS refreshed"
    )
    return (
        report_sums(spark, daily)
        .join(refreshed_dates, "sale_date", "left")
        .fillna({"refreshed": False})
    )


def report_sums(spark: SparkSession, source: str) -> DataFrame:
    """Return the ``total`` per ``sale_date`` from a table of daily cells, such as the target of sum-sales."""
    sums = SUM_CELLS.read(spark, source).filter(
        (col("family") == FAMILY) & (col("qualifier") == SUM)
    )
    return sums.selectExpr("row_key AS sale_date", "value AS total")


def update_sales_totals(
    spark: SparkSession, source: str, puts: str, target: str
) -> DataFrame:
    """Incrementally update stored daily totals from a change log, rewriting only the affected dates.

    A missing target is initialized from ``source``. Sales from all applied logs are stored with the target, so
    they count whether or not they have been merged into ``source``. Affected dates are recomputed rather than
    adjusted, so applying a log is idempotent. An affected date with no remaining sales is deleted.
    Returns each date's ``old_total`` and ``new_total``, and whether it was ``touched``.
    """
    cells = read_cells(spark, source)
    change_log = extract_sale_versions(spark.read.schema(PUTS_SCHEMA).parquet(puts))
    table = DAILY_TOTALS.at(spark, target)
    applied_puts = MERGED_CELLS.at(spark, f"{target}/applied")
    old_totals = (
        table.read()
        if table.exists()
        else table.replace(compute_totals_by_date(get_current_sales(cells)))
    )

    _merge_change_log(applied_puts, change_log)
    affected_dates = materialize(change_log.select("sale_date").distinct())
    combined_cells = union_cells_and_puts(
        cells, applied_puts.read().withColumn("put_id", lit(0))
    )
    new_totals = compute_totals_by_date(
        get_current_sales(
            _filter_by_date_prefix(combined_cells, affected_dates), recency="precedence"
        )
    )
    table.upsert(
        affected_dates.join(new_totals, "sale_date", "left"),
        delete_where=col("total").isNull(),
    )

    return (
        old_totals.toDF("sale_date", "old_total")
        .join(table.read().toDF("sale_date", "new_total"), "sale_date", "full")
        .join(affected_dates.withColumn("touched", lit(True)), "sale_date", "left")
        .fillna({"touched": False})
    )


def _merge_change_log(table: KeyedTable, change_log: DataFrame) -> None:
    """Deduplicate the log to the latest put per cell, look up only those cells, and upsert the ones that change."""
    with table.matched(
        latest_per_key(change_log, CELL_KEY, ["version", "put_id"])
    ) as matched_puts:
        table.upsert(resolve_put_conflicts(matched_puts))


def _upsert_sums(cells: DataFrame, table: KeyedTable, rejects: str) -> DataFrame:
    """Upsert the daily sums of ``cells``, quarantine invalid rows, and return the sum cells."""
    aggregated = aggregate_with_rejects(
        validate_sales_rows(cells), ["sale_date"], [F.sum("amount").alias("total")]
    )
    sums = unpivot_to_cells(
        accepted(aggregated), "sale_date", FAMILY, {SUM: col("total")}
    )
    run_concurrently(
        cells.sparkSession,
        lambda: table.upsert(sums),
        lambda: write_rejects(aggregated, rejects),
    )
    return sums


def _filter_by_date_prefix(cells: DataFrame, dates: DataFrame) -> DataFrame:
    """Filter ``cells`` to ``dates``. The result may also include a few other dates that match by prefix."""
    prefixes = [row.sale_date for row in dates.take(MOST_PREFIX_FILTERS + 1)]
    if len(prefixes) > MOST_PREFIX_FILTERS:
        return cells.join(dates, sale_date() == col("sale_date"), "left_semi")
    return cells.filter(
        reduce(operator.or_, map(col("row_key").startswith, prefixes), lit(False))
    )
