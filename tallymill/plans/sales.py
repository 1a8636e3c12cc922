"""Queries over ``sales_cells`` and its log of pending writes, ``sales_puts``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.analytics import sales as analytics
from tallymill.jobs import sales as jobs
from tallymill.jobs.models import forecast_sales
from tallymill.jobs.replay import prepare_stream_source
from tallymill.operators.cells import pivot_column_family
from tallymill.scratch import new_scratch_path
from tallymill.sources.sales import FAMILY, get_current_sales
from tallymill.sources.tables import read_table, table_path
from tallymill.streaming.sales import track_daily_sales


def _get_cells_path(data_dir: str) -> str:
    return table_path(data_dir, "sales_cells")


def receipt_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot cells into one row per receipt with the latest raw sales, units and note values."""
    return pivot_column_family(
        read_table(spark, data_dir, "sales_cells"), FAMILY, ["sales", "units", "note"]
    )


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt's date and current amount."""
    return get_current_sales(read_table(spark, data_dir, "sales_cells"))


def totals_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum current sales by date."""
    return analytics.compute_totals_by_date(sales(spark, data_dir))


def restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each date's end-of-day sales total with its current total."""
    return analytics.compute_restatements(read_table(spark, data_dir, "sales_cells"))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by day, month and year, with refunds and running totals."""
    return analytics.compute_calendar_rollup(sales(spark, data_dir))


def best_stores_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stores by sales for each date."""
    return analytics.get_top_stores_per_date(sales(spark, data_dir))


def smoothed_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily sales totals and their exponential moving average."""
    return analytics.compute_store_totals_ema(sales(spark, data_dir))


def outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers among each store's sale amounts."""
    return analytics.detect_outliers(sales(spark, data_dir))


def sales_by_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily totals into a copy of ``prior_day_cells``."""
    initial_path = table_path(data_dir, "prior_day_cells")
    return jobs.sum_sales(
        spark,
        _get_cells_path(data_dir),
        new_scratch_path(spark),
        new_scratch_path(spark),
        initial_path,
    )


def merged_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the write log into the cell table."""
    return jobs.merge_puts(
        spark,
        _get_cells_path(data_dir),
        table_path(data_dir, "sales_puts"),
        new_scratch_path(spark),
    )


def merged_and_summed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the write log into a copy of the cells, upsert daily totals into a copy of ``prior_day_cells``, and return its totals."""
    log_paths = [table_path(data_dir, "sales_puts")]
    initial_path = table_path(data_dir, "prior_day_cells")
    merged_path, daily_totals_path, rejects_path = (
        new_scratch_path(spark) for _ in range(3)
    )
    return jobs.merge_and_sum(
        spark,
        log_paths,
        merged_path,
        daily_totals_path,
        rejects_path,
        _get_cells_path(data_dir),
        initial_path,
    )


def updated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily totals, then update only the dates affected by the write log."""
    return jobs.update_sales_totals(
        spark,
        _get_cells_path(data_dir),
        table_path(data_dir, "sales_puts"),
        new_scratch_path(spark),
    )


def store_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's last two weeks of sales from its earlier history."""
    return forecast_sales(spark, _get_cells_path(data_dir), new_scratch_path(spark))


def streamed_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the cell versions and maintain daily sales totals."""
    source = prepare_stream_source(spark, data_dir, "sales_cells")
    return track_daily_sales(
        spark, source, new_scratch_path(spark), new_scratch_path(spark)
    )
