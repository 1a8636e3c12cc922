"""Jobs that train and evaluate a model.

Each writes ``predictions`` (Parquet) and ``scores`` (JSON) under its output path, and logs the scores.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallymill.models.categories import classify_categories
from tallymill.models.evaluation import EvaluationResult
from tallymill.models.forecast import forecast_store_sales
from tallymill.models.virality import predict_virality
from tallymill.sinks.versions import publish
from tallymill.sources.lines import read_numbered_lines
from tallymill.sources.sales import get_current_sales, read_cells
from tallymill.sources.tables import VIDEO_LINES_SCHEMA
from tallymill.sources.videos import get_latest_videos, parse_video_records

log = logging.getLogger(__name__)


def fill_categories(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Predict missing and held-out video categories, and report accuracy against a constant baseline."""
    videos = get_latest_videos(
        parse_video_records(read_numbered_lines(spark, source, VIDEO_LINES_SCHEMA))
    )
    return _store(spark, classify_categories(videos), output)


def spot_viral_videos(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Predict fast growth for held-out videos, and report the area under the ROC curve."""
    return _store(
        spark,
        predict_virality(
            parse_video_records(read_numbered_lines(spark, source, VIDEO_LINES_SCHEMA))
        ),
        output,
    )


def forecast_sales(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Forecast each store's last two weeks of sales, and report the error against a per-store median baseline."""
    return _store(
        spark,
        forecast_store_sales(get_current_sales(read_cells(spark, source))),
        output,
    )


def _store(spark: SparkSession, evaluation: EvaluationResult, output: str) -> DataFrame:
    predictions_path = publish(
        spark, f"{output}/predictions", evaluation.predictions.write.parquet
    )
    scores_path = publish(spark, f"{output}/scores", evaluation.scores.write.json)
    log.info("held-out scores: %s", spark.read.text(scores_path).first().value)
    return spark.read.schema(evaluation.predictions.schema).parquet(predictions_path)
