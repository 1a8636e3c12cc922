"""Logistic regression over column expressions."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, exp, lit

from tallymill.scratch import ScratchTable

log = logging.getLogger(__name__)

MAX_ITERATIONS = 200


def fit_log_odds(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression of a boolean ``label`` on non-null ``features`` and return its log-odds expression.

    Identical examples are aggregated into one weighted row, so low-cardinality features keep iterations
    cheap regardless of input size. The log odds are 0 if the training set is empty.
    """
    feature_cols = {
        f"feature_{index}": feature.cast("double")
        for index, feature in enumerate(features)
    }
    weighted_df = (
        train_df.withColumns({**feature_cols, "label": label.cast("double")})
        .groupBy(*feature_cols, "label")
        .count()
    )
    examples = ScratchTable(weighted_df, size=count("*"))
    if not examples.measured["size"]:
        return lit(0.0)
    estimator = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=1e-3,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    model = estimator.fit(
        examples.rows.withColumn("features", array_to_vector(array(*feature_cols)))
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning(
            "the logistic regression had not converged after %d iterations",
            MAX_ITERATIONS,
        )
    examples.discard()
    terms = [
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    ]
    return sum(terms, lit(model.intercept))


def probability(log_odds: Column) -> Column:
    """Convert log odds to a probability with the sigmoid function."""
    return 1 / (1 + exp(-log_odds))
