"""Predict a video's category from its links, uploader and length."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    log1p,
    struct,
    when,
)

from tallymill.models.evaluation import EvaluationResult, is_held_out
from tallymill.models.logistic import fit_log_odds
from tallymill.operators.ranking import top_n_per_group
from tallymill.operators.skew import salted_join
from tallymill.scratch import ScratchTable, materialize
from tallymill.sources.videos import extract_related_ids, with_counts

# Low-cardinality features for each (video, candidate category) pair.
_FEATURES = (
    "round(ln(1 + link_votes), 1)",
    "round(link_votes / (1 + all_link_votes), 1)",
    "round(uploader_share, 1)",
    "round(ln(category_videos), 1)",
    "least(pow(round(2 * coalesce(log_length - usual_log_length, 0)), 2), 36)",
)


def classify_categories(videos: DataFrame) -> EvaluationResult:
    """Return a ``predicted`` category for every unlabeled or held-out video.

    Their labels are masked up front to prevent leakage. A video's candidates are the categories of
    its linked videos and its uploader's most frequent category. A binary logistic regression trained
    on the remaining videos scores each candidate, so the number of categories does not matter.
    Videos without a candidate fall back to the most frequent category, which is also the baseline.
    """
    is_target = is_held_out() | (col("category") == "")
    prepared_videos = materialize(
        with_counts(videos, "length").select(
            "line_id",
            "video_id",
            "uploader",
            "category",
            when(~is_target, col("category")).alias("known"),
            log1p("length").alias("log_length"),
            extract_related_ids().alias("links"),
        )
    )
    category_stats = ScratchTable(
        prepared_videos.filter("known IS NOT NULL")
        .groupBy(col("known").alias("candidate"))
        .agg(
            count("*").alias("category_videos"),
            avg("log_length").alias("usual_log_length"),
        ),
        commonest=expr("min_by(candidate, struct(-category_videos, candidate))"),
    )
    baseline_category = lit(category_stats.measured["commonest"])

    features = [expr(feature) for feature in _FEATURES]
    candidates = materialize(_build_candidates(prepared_videos)).join(
        category_stats.rows, "candidate"
    )
    log_odds = fit_log_odds(
        candidates.filter("known IS NOT NULL"), features, expr("candidate = known")
    )
    scored_candidates = candidates.filter("known IS NULL").select(
        "line_id", "candidate", log_odds.alias("log_odds")
    )
    top_candidates = top_n_per_group(
        scored_candidates, 1, ["line_id"], [desc("log_odds"), "candidate"]
    )

    predictions = materialize(
        prepared_videos.filter("known IS NULL")
        .join(top_candidates, "line_id", "left")
        .select(
            "video_id",
            "category",
            coalesce("candidate", baseline_category).alias("predicted"),
        )
    )
    metrics = predictions.filter("category != ''").agg(
        count("*").alias("held_out"),
        avg(expr("int(category = predicted)")).alias("accuracy"),
        avg((col("category") == baseline_category).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    return EvaluationResult(predictions, metrics)


def _build_candidates(videos: DataFrame) -> DataFrame:
    """Aggregate link and uploader votes per video and ``candidate`` category."""
    votes = _compute_link_votes(videos).unionByName(
        _compute_uploader_votes(videos), allowMissingColumns=True
    )
    video_window = Window.partitionBy("line_id")
    return (
        votes.groupBy("line_id", "candidate")
        .agg(
            count("is_link").alias("link_votes"),
            expr("coalesce(max(uploader_share), 0) AS uploader_share"),
        )
        .withColumn("all_link_votes", F.sum("link_votes").over(video_window))
        .join(videos.select("line_id", "known", "log_length"), "line_id")
    )


def _compute_link_votes(videos: DataFrame) -> DataFrame:
    """Emit the known category of each link endpoint as a vote for the other endpoint's category."""
    links = videos.selectExpr(
        "line_id AS src", "known AS src_known", "explode(links) AS video_id"
    )
    resolved_links = salted_join(
        links,
        videos.selectExpr("video_id", "line_id AS dst", "known AS dst_known"),
        "video_id",
    )
    bidirectional_expr = (
        "stack(2, src, dst_known, dst, src_known) AS (line_id, candidate)"
    )
    return resolved_links.selectExpr(bidirectional_expr, "true AS is_link").dropna()


def _compute_uploader_votes(videos: DataFrame) -> DataFrame:
    """Return the uploader's most frequent category and its leave-one-out share for each video."""
    uploader_stats = (
        videos.filter("known IS NOT NULL")
        .groupBy("uploader", "known")
        .count()
        .groupBy("uploader")
        .agg(
            F.max(struct("count", "known")).alias("main"), F.sum("count").alias("total")
        )
    )
    share_expr = "(main.count - int(known <=> main.known)) / (1 + total - int(known IS NOT NULL))"
    return (
        salted_join(
            videos.select("line_id", "uploader", "known"), uploader_stats, "uploader"
        )
        .selectExpr(
            "line_id", "main.known AS candidate", f"{share_expr} AS uploader_share"
        )
        .filter("uploader_share > 0")
    )
