"""The evaluation result type and train/test split for predictive models."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

HOLD_OUT_EVERY = 5


class EvaluationResult(NamedTuple):
    """Out-of-sample predictions and a single-row DataFrame of evaluation metrics."""

    predictions: DataFrame
    scores: DataFrame


def is_held_out() -> Column:
    """Return a predicate that deterministically assigns every fifth ``line_id`` to the test set."""
    return col("line_id") % HOLD_OUT_EVERY == 0
