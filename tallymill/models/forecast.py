"""Forecast each store's daily sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expm1,
    expr,
    floor,
    lit,
    log2,
    median,
    percentile_approx,
    pmod,
    try_divide,
    unix_date,
    when,
)

from tallymill.analytics.sales import parse_valid_sale_dates, compute_totals_by_store
from tallymill.models.evaluation import EvaluationResult
from tallymill.scratch import ScratchTable, materialize

RECENT_DAYS = 42
# Corrections are fitted in this order. The prior weight is the sample size at which a factor shrinks halfway to 1.
# There are at most 127 tiers and 7 weekdays, so their factors can be broadcast.
_POOLED_PRIOR_WEIGHTS = {"tier": 0, "weekday": 20}
_STORE_PRIOR_WEIGHT = 50


def forecast_store_sales(sales: DataFrame, horizon_days: int = 14) -> EvaluationResult:
    """Return a ``forecast`` of each store's daily totals for the last ``horizon_days``, using only earlier days.

    Receipt counts are more stable than amounts, so the forecast starts from the expected count: the
    store's share of recent receipts across all stores on that weekday. Three correction factors,
    fitted per volume tier, weekday and store, convert it to an amount. All are medians, which are
    robust to data entry errors and outlier days. The metrics are the mean absolute errors of the
    forecast and of the ``baseline``, the store's median total.
    """
    epoch_day = unix_date("sale_date")
    daily_totals = ScratchTable(
        parse_valid_sale_dates(compute_totals_by_store(sales)),
        last_day=F.max(epoch_day),
    )
    days_ahead = epoch_day - lit(daily_totals.measured["last_day"]) + horizon_days
    totals = _with_expected_receipts(
        daily_totals.rows.withColumns(
            {"days_ahead": days_ahead, "weekday": pmod(epoch_day, 7)}
        )
    )

    for key, prior_weight in _POOLED_PRIOR_WEIGHTS.items():
        totals = _apply_correction_factors(
            totals,
            key,
            broadcast(
                materialize(_compute_correction_factors(totals, key, prior_weight))
            ),
        )
    totals = _apply_correction_factors(
        totals,
        "store",
        _compute_correction_factors(totals, "store", _STORE_PRIOR_WEIGHT),
    )

    predictions = materialize(
        totals.filter("days_ahead > 0").selectExpr(
            "store", "sale_date", "total AS actual", "baseline", "forecast"
        )
    )
    metrics = predictions.selectExpr(
        "count(*) AS held_out",
        "avg(abs(forecast - actual)) AS error",
        "avg(abs(baseline - actual)) AS baseline_error",
    )
    return EvaluationResult(predictions, metrics)


def _with_expected_receipts(totals: DataFrame) -> DataFrame:
    """Add ``baseline``, expected receipts as ``forecast``, and the volume ``tier``. Drop stores with no history."""
    history = totals.filter("days_ahead <= 0")
    # These medians aggregate only one value per calendar day.
    store_stats = history.groupBy("store").agg(
        median("total").alias("baseline"), F.sum("receipts").alias("in_store")
    )
    store_stats = ScratchTable(store_stats, everywhere=F.sum("in_store"))
    daily_receipts = materialize(
        history.groupBy("days_ahead", "weekday").agg(F.sum("receipts").alias("on_day"))
    )
    recent_median = median(when(col("days_ahead") > -RECENT_DAYS, col("on_day")))
    weekday_receipts = daily_receipts.groupBy("weekday").agg(
        coalesce(recent_median, median("on_day")).alias("on_weekday")
    )

    # Use actual volume for historical days so that the correction factors do not cancel out growth.
    rate = (
        col("in_store")
        / lit(store_stats.measured["everywhere"])
        * coalesce("on_day", "on_weekday", lit(1))
    )
    # Only days with a sale have a total, so use the mean of a zero-truncated Poisson distribution.
    forecast_cols = {
        "forecast": rate / -expm1(-rate),
        "tier": floor(2 * log2(1 + rate)),
    }
    return materialize(
        totals.join(store_stats.rows, "store")
        .join(daily_receipts, ["days_ahead", "weekday"], "left")
        .join(broadcast(weekday_receipts), "weekday", "left")
        .withColumns(forecast_cols)
    )


def _compute_correction_factors(
    totals: DataFrame, key: str, prior_weight: int
) -> DataFrame:
    """Compute the median historical actual-to-forecast ratio per ``key``, shrunk towards 1 for small samples."""
    ratio = try_divide("total", "forecast")
    weight = try_divide(count(ratio), count(ratio) + prior_weight)
    factor = 1 + weight * (percentile_approx(ratio, 0.5) - 1)
    return totals.filter("days_ahead <= 0").groupBy(key).agg(factor.alias("factor"))


def _apply_correction_factors(
    totals: DataFrame, key: str, factors: DataFrame
) -> DataFrame:
    corrected_forecast = expr("forecast * coalesce(factor, 1)")
    return (
        totals.join(factors, key, "left")
        .withColumn("forecast", corrected_forecast)
        .drop("factor")
    )
