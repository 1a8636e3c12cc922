"""Regression of view counts on video age and length."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, expr, log1p, when

from tallymill.sources.videos import with_counts

_REGRESSION_COLUMNS = ["age", "length", "views"]
# Treat age and length as collinear when 1 - correlation**2 is within rounding error of zero.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_views_regression(videos: DataFrame, min_videos: int = 30) -> DataFrame:
    """Fit a least-squares regression of ln(1 + views) on ln(1 + age) and ln(1 + length) for each category.

    With two predictors the normal equations have a closed form in the covariances, so all
    categories are fitted in one aggregation. The fit is null when there is no unique solution.
    """
    log_df = (
        with_counts(videos, *_REGRESSION_COLUMNS)
        .dropna(subset=_REGRESSION_COLUMNS)
        .withColumns({name: log1p(name) for name in _REGRESSION_COLUMNS})
    )
    moments = log_df.groupBy("category").agg(
        count("*").alias("videos"),
        expr("min(age) < max(age) AND min(length) < max(length)").alias("both_vary"),
        *[avg(name).alias(f"mean_{name}") for name in _REGRESSION_COLUMNS],
        *[
            covar_pop(x, y).alias(f"{x}_{y}")
            for x, y in combinations_with_replacement(_REGRESSION_COLUMNS, 2)
        ],
    )
    determinant = expr("age_age * length_length - age_length * age_length")
    has_unique_solution = col("both_vary") & (
        determinant > expr("age_age * length_length") * _COLLINEARITY_TOLERANCE
    )
    numerators = {
        "age_weight": "age_views * length_length - length_views * age_length",
        "length_weight": "length_views * age_age - age_views * age_length",
    }
    return (
        moments.filter(col("videos") >= min_videos)
        .withColumns(
            {
                name: when(has_unique_solution, expr(numerator) / determinant)
                for name, numerator in numerators.items()
            }
        )
        .selectExpr(
            "category",
            "videos",
            "mean_views - age_weight * mean_age - length_weight * mean_length AS intercept",
            "age_weight",
            "length_weight",
            "sqrt(abs(views_views - age_weight * age_views - length_weight * length_views)) AS rmse",
        )
    )
