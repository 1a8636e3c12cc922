"""Cluster uploaders by video count, average video length and average views."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, lit

from tallymill.scratch import ScratchTable
from tallymill.sources.videos import with_counts

log = logging.getLogger(__name__)

MAX_ITERATIONS = 200


def compute_uploader_segments(
    videos: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each uploader's ``videos``, ``avg_length``, ``avg_views`` and 0-based k-means ``segment``.

    Features are transformed with ln(1 + x) so that a few outliers do not each get their own cluster.
    """
    uploader_stats = ScratchTable(
        with_counts(videos, "length", "views")
        .dropna(subset=["length", "views"])
        .groupBy("uploader")
        .agg(
            count("*").alias("videos"),
            avg("length").alias("avg_length"),
            avg("views").alias("avg_views"),
        ),
        size=count("*"),
    )
    if not uploader_stats.measured["size"]:
        return uploader_stats.rows.withColumn("segment", lit(0))
    feature_vector = array_to_vector(
        expr("array(log1p(videos), log1p(avg_length), log1p(avg_views))")
    )
    features_df = uploader_stats.rows.withColumn("features", feature_vector)
    # The block solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(
        predictionCol="segment",
        k=num_segments,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=0.01,
        solver="row",
    )
    model = kmeans.fit(features_df)
    if model.summary.numIter >= MAX_ITERATIONS:
        log.warning(
            "the segments had not converged after %d iterations", MAX_ITERATIONS
        )
    return model.transform(features_df).drop("features")
