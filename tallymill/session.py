"""SparkSession creation and configuration for this library's jobs."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing Python call sites adds milliseconds per column expression to every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs reuse more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str, master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def pin_shuffle_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default to one shuffle partition per core in local mode, where 200 would be mostly overhead.

    Use this for workloads whose partitions AQE cannot coalesce: stateful streaming and cached joins.
    """
    sc = spark.sparkContext
    is_local = sc.master.startswith("local")
    return default_settings(
        spark,
        {"spark.sql.shuffle.partitions": sc.defaultParallelism} if is_local else {},
    )
