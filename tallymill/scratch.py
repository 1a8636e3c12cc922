"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, protects against executor loss, and gives the optimizer accurate
size statistics. All tables are written under a directory that this process creates, and cleanup never
deletes anything outside it.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallymill.filesystem import Location

_RUN_DIR_NAME = f"tallymill-{uuid4().hex}"
_intermediate_dir: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Name a new, unused folder below ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it is then given a temporary folder that goes with the process.
    """
    if not _get_checkpoint_dir(spark):
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="tallymill-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        spark.sparkContext.setCheckpointDir(temp_dir)
    parent_dir = (
        _intermediate_dir.get() or f"{_get_checkpoint_dir(spark)}/{_RUN_DIR_NAME}"
    )
    return f"{parent_dir}/{uuid4().hex}"


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's intermediate tables, invalidating any DataFrames that read them."""
    if checkpoint_dir := _get_checkpoint_dir(spark):
        Location(spark, f"{checkpoint_dir}/{_RUN_DIR_NAME}").remove()


class ScratchTable:
    """A DataFrame materialized as Parquet in the scratch directory.

    ``rows`` reads the data back. Keyword arguments define aggregate metrics, which are observed during
    the write without a second pass and exposed in ``measured``.
    """

    def __init__(self, df: DataFrame, **metrics: Column):
        spark = df.sparkSession
        self.path = new_scratch_path(spark)
        observation = Observation()
        metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
        (df.observe(observation, *metric_exprs) if metric_exprs else df).write.parquet(
            self.path
        )
        self.measured: dict[str, Any] = observation.get if metric_exprs else {}
        self.rows = spark.read.schema(df.schema).parquet(self.path)

    def discard(self) -> None:
        """Delete the table's files. Call this only once nothing reads the table."""
        Location(self.rows.sparkSession, self.path).remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table for reuse and read it back in ``spark`` (by default, its own session)."""
    scratch_table = ScratchTable(df)
    return (
        spark.read.schema(df.schema).parquet(scratch_table.path)
        if spark
        else scratch_table.rows
    )


def materialize_and_clean_up(
    spark: SparkSession, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute_fn``, then delete the intermediate tables it wrote."""
    intermediate_path = new_scratch_path(spark)
    token = _intermediate_dir.set(intermediate_path)
    try:
        result_df = compute_fn()
    finally:
        _intermediate_dir.reset(token)
    materialized_df = materialize(result_df)
    Location(spark, intermediate_path).remove()
    return materialized_df
