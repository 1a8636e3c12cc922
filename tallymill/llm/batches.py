"""Helpers for running NumPy code on executors over size-bounded slices of Arrow batches."""

import shutil
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallymill
from tallymill.llm.corpus import get_unused_column_name
from tallymill.operators.reuse import with_column_evaluated_once

SLICE_SIZE = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[Sequence | np.ndarray | pa.Array]


def with_batch_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    compute: Callable[..., Columns],
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df``, replacing existing columns of the same name.

    ``compute`` receives one Arrow array per input and returns the new columns. The first input must contain
    strings, binary values or lists. Each call receives about ``slice_size`` bytes or list elements of it, or one
    oversized row.
    """
    arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in _slice_by_size(batch.field(0), slice_size):
                yield _build_record_batch(
                    compute(*batch[row_slice].flatten()), arrow_schema
                ).to_struct_array()
        _release_memory()

    result_col = get_unused_column_name(df, "results")
    input_struct = struct(
        *[column.alias(f"input_{index}") for index, column in enumerate(inputs)]
    )
    result_df = with_column_evaluated_once(df, result_col, compute_udf(input_struct))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in arrow_schema.names}
    ).drop(result_col)


def summarize_partitions(
    df: DataFrame,
    schema: str,
    summarize: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``summarize`` to each partition's slices, sized by the first column, and return the rows it yields."""
    arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in _slice_by_size(batch.column(0), SLICE_SIZE)
        )
        for columns in summarize(slices):
            yield _build_record_batch(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def sum_to_vector(entries_df: DataFrame, size: int) -> np.ndarray:
    """Sum ``amount`` by ``position`` and collect the result as a dense vector of length ``size``."""
    sums = entries_df.groupBy("position").agg(F.sum("amount").alias("amount")).toArrow()
    vector = np.zeros(size)
    vector[sums["position"].to_numpy()] = sums["amount"].to_numpy()
    return vector


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def pack_lists(lists: pa.ListArray, dtype: np.dtype) -> list[bytes]:
    """Serialize each numeric list to bytes, which Spark stores and transfers much faster than arrays."""
    values = lists.values.to_numpy().astype(dtype)
    return [
        values[start:end].tobytes()
        for start, end in pairwise(lists.offsets.to_pylist())
    ]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _prepare_arrow_execution(spark: SparkSession, schema: str) -> pa.Schema:
    """Ship this package to the executors and return ``schema`` as an Arrow schema.

    Also sets an Arrow batch size limit suited to long texts, unless the session already has one.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_SIZE)
    package_dir = Path(tallymill.__file__).resolve().parent
    archive_base = Path(SparkFiles.getRootDirectory(), "packages", package_dir.name)
    if package_dir.is_dir() and not archive_base.with_suffix(".zip").exists():
        spark.sparkContext.addPyFile(
            shutil.make_archive(
                str(archive_base), "zip", package_dir.parent, package_dir.name
            )
        )
    return to_arrow_schema(StructType.fromDDL(schema))


def _release_memory() -> None:
    """Release unused pool memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _slice_by_size(values: pa.Array, size: int) -> list[slice]:
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    _, starts = np.unique(
        lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // size,
        return_index=True,
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    ]


def _build_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(arrow_type)
            if isinstance(column, pa.Array)
            else pa.array(column, arrow_type)
        )
        for column, arrow_type in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
