"""Sales reports. Functions that take ``sales`` expect the output of ``get_current_sales``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    max_by,
    when,
)

from tallymill.functions.clock import end_of_day_millis, parse_compact_date
from tallymill.operators.halving import with_halving_average
from tallymill.operators.ranking import top_n_per_group
from tallymill.operators.reuse import with_column_evaluated_once
from tallymill.operators.running import with_running_totals
from tallymill.operators.skew import salted_join
from tallymill.scratch import materialize
from tallymill.sources.sales import extract_sale_versions, store


def compute_totals_by_date(sales: DataFrame) -> DataFrame:
    """Return the ``total`` per ``sale_date``, which is a raw string from the row key and may not be a valid date."""
    return sales.groupBy("sale_date").agg(F.sum("amount").alias("total"))


def compute_totals_by_store(sales: DataFrame) -> DataFrame:
    """Return ``total`` and ``receipts`` per ``sale_date`` and ``store``, excluding receipts without a store."""
    store_sales = sales.withColumn("store", store()).filter("store != ''")
    return store_sales.groupBy("sale_date", "store").agg(
        F.sum("amount").alias("total"), count("*").alias("receipts")
    )


def parse_valid_sale_dates(df: DataFrame) -> DataFrame:
    """Parse the ``sale_date`` string as a date and drop rows where it is invalid."""
    parsed = with_column_evaluated_once(
        df, "day", parse_compact_date(col("sale_date"))
    ).filter("day IS NOT NULL")
    return parsed.withColumn("sale_date", col("day")).drop("day")


def get_top_stores_per_date(sales: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` stores with the highest total on each date."""
    top_stores = top_n_per_group(
        compute_totals_by_store(sales), n, ["sale_date"], [desc("total"), "store"]
    )
    return top_stores.select("sale_date", "rank", "store", "total", "receipts")


def compute_store_totals_ema(sales: DataFrame) -> DataFrame:
    """Return each store's daily totals and their exponential moving average, skipping days without sales."""
    daily_totals = parse_valid_sale_dates(compute_totals_by_store(sales)).select(
        "store", "sale_date", "total"
    )
    return with_halving_average(
        daily_totals, ["store"], "sale_date", "total", "smoothed"
    )


def compute_calendar_rollup(sales: DataFrame) -> DataFrame:
    """Compute receipts, total, refunds and running total by day, month and year.

    Months and years are rolled up from daily totals, so the running total window has one row per calendar period.
    """
    daily_totals = sales.groupBy("sale_date").agg(
        count("*").alias("receipts"),
        F.sum("amount").alias("total"),
        F.sum(least("amount", lit(0))).alias("refunds"),
    )
    starts = expr(
        "map('day', sale_date, 'month', trunc(sale_date, 'month'), 'year', trunc(sale_date, 'year'))"
    )
    periods = (
        parse_valid_sale_dates(daily_totals)
        .select("*", explode(starts).alias("level", "period_start"))
        .groupBy("level", "period_start")
        .agg(*[F.sum(name).alias(name) for name in ("receipts", "total", "refunds")])
    )
    return periods.withColumn(
        "running_total",
        F.sum("total").over(Window.partitionBy("level").orderBy("period_start")),
    )


def compute_restatements(cells: DataFrame) -> DataFrame:
    """Compare each day's total as of end of day (UTC) with its current total, and count the changed receipts."""
    version_before_close = when(
        col("version") < end_of_day_millis(col("sale_date")), col("version")
    )
    receipts = (
        parse_valid_sale_dates(extract_sale_versions(cells))
        .groupBy("sale_date", "row_key")
        .agg(
            max_by("amount", version_before_close).alias("closing"),
            max_by("amount", "version").alias("present"),
        )
        .dropna(how="all", subset=["closing", "present"])
    )
    return receipts.groupBy("sale_date").agg(
        expr("coalesce(sum(closing), 0)").alias("closing_total"),
        expr("coalesce(sum(present), 0)").alias("current_total"),
        expr("count_if(closing IS NULL)").alias("added"),
        expr("count_if(present IS NULL)").alias("voided"),
        expr("count_if(closing != present)").alias("corrected"),
    )


def detect_outliers(sales: DataFrame, threshold: int = 20) -> DataFrame:
    """Return sales that deviate from their store's median by more than ``threshold * max(MAD, 1)``.

    MAD is the store's median absolute deviation. Both statistics are exact: they are computed from partitioned
    counts of distinct amounts, and doubled so that the mean of the two middle values remains an integer.
    """
    receipts = materialize(sales.select("row_key", store().alias("store"), "amount"))
    counts = materialize(receipts.groupBy("store", "amount").count())
    medians = _compute_doubled_medians(
        counts.selectExpr("store", "CAST(amount AS decimal(22, 0)) AS value", "count")
    )
    doubled_deviation = "abs(2 * CAST(amount AS decimal(22, 0)) - doubled)"
    deviations = salted_join(counts, medians, "store").groupBy(
        "store", expr(f"{doubled_deviation} AS value")
    )
    store_mads = _compute_doubled_medians(
        deviations.agg(F.sum("count").alias("count"))
    ).toDF("store", "quadrupled")
    return (
        salted_join(receipts, medians.join(store_mads, "store"), "store")
        .filter(f"2 * {doubled_deviation} > {threshold} * greatest(quadrupled, 4)")
        .selectExpr(
            *receipts.columns,
            "double(doubled) / 2 AS store_median",
            "double(quadrupled) / 4 AS store_spread",
        )
    )


def _compute_doubled_medians(value_counts: DataFrame) -> DataFrame:
    """Return twice the median for each ``store``, given the ``count`` of each distinct ``value``."""
    cumulative_counts = with_running_totals(
        value_counts, ["value"], {"sales": col("count")}, ["store"]
    )
    lower, upper = (
        f"min(value) FILTER (WHERE 2 * sales_so_far {op} sales_in_all)"
        for op in (">=", ">")
    )
    return materialize(
        cumulative_counts.groupBy("store").agg(expr(f"{lower} + {upper} AS doubled"))
    )
