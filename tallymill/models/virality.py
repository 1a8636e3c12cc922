"""Predict rapid view growth from a video's first crawl."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    lag,
    lead,
    lit,
    log1p,
    when,
)

from tallymill.analytics.videos import get_latest_views_per_crawl
from tallymill.functions.numbers import parse_decimal
from tallymill.models.evaluation import EvaluationResult, is_held_out
from tallymill.models.logistic import fit_log_odds, probability
from tallymill.operators.running import with_running_totals
from tallymill.scratch import materialize
from tallymill.sources.videos import with_counts

VIRAL_PERCENT_PER_DAY = 1
_COUNT_COLUMNS = ("age", "length", "views", "ratings", "comments")


def predict_virality(records: DataFrame) -> EvaluationResult:
    """Return the ``viral`` label and predicted ``probability`` for held-out videos crawled at least twice.

    A video is viral if its views grow by more than 1% per day between its first two crawls. Features
    come from the first crawl only. The evaluation metric is the area under the ROC curve.
    """
    crawl_window = Window.partitionBy("video_id").orderBy("crawl_date")
    views_gained = lead("views").over(crawl_window) - col("views")
    elapsed_days = datediff(lead("crawl_date").over(crawl_window), "crawl_date")
    rating = parse_decimal(col("raw_rating"))
    examples = materialize(
        with_counts(get_latest_views_per_crawl(records), *_COUNT_COLUMNS)
        .select(
            "video_id",
            *_COUNT_COLUMNS,
            when(rating.between(0, 5), rating).alias("rating"),
            (
                views_gained * 100
                > col("views").cast("decimal(19, 0)")
                * elapsed_days
                * VIRAL_PERCENT_PER_DAY
            ).alias("viral"),
            is_held_out().alias("held_out"),
            lag("crawl_date").over(crawl_window).isNull().alias("is_first"),
        )
        .filter("is_first AND viral IS NOT NULL")
    )
    log_odds = fit_log_odds(
        examples.filter("NOT held_out"), _build_feature_columns(), col("viral")
    )
    predictions = examples.filter("held_out").select(
        "video_id", "viral", probability(log_odds).alias("probability")
    )
    return EvaluationResult(
        predictions, compute_roc_auc(predictions, "probability", "viral")
    )


def compute_roc_auc(
    predictions: DataFrame, score_col: str, label_col: str
) -> DataFrame:
    """Compute exact ROC AUC: the probability that a positive row outscores a negative one, counting ties as half."""
    counts_by_score = predictions.groupBy(score_col).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    u_statistic = "sum(positives * (negatives_so_far - negatives / 2))"
    return with_running_totals(
        counts_by_score, [score_col], {"negatives": col("negatives")}
    ).selectExpr(
        "sum(positives) AS positives",
        "sum(negatives) AS negatives",
        f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS auc",
    )


def _build_feature_columns() -> list[Column]:
    log_counts = [log1p(coalesce(name, lit(0))) for name in _COUNT_COLUMNS]
    return [
        *log_counts,
        coalesce("rating", lit(0.0)),
        col("age").isNull().cast("double"),
    ]
