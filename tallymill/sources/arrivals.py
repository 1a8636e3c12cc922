"""Incremental file ingestion for batch jobs: discover unprocessed input files and read each one once."""

import re
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from tallymill.filesystem import Location, list_files
from tallymill.sinks.keyed import TableSpec
from tallymill.sources.lines import (
    with_file_metadata,
    with_ordered_line_id,
    parse_line_table_path,
)

_PROCESSED_FILES = TableSpec(
    "path string, length bigint, modified bigint", keys=("path",)
)
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


def read_new_line_files(
    spark: SparkSession,
    source: str,
    table_schema: str,
    manifest_path: str,
    batch_bytes: int,
) -> Iterator[DataFrame]:
    """Yield lines from files that are new or modified relative to the manifest, in batches of about ``batch_bytes``.

    The output matches ``read_ordered_lines``. A batch's files are recorded in the manifest only when the next
    batch is requested, so an incomplete batch is reprocessed on the next run.
    """
    manifest = _PROCESSED_FILES.at(spark, manifest_path)
    table_path = parse_line_table_path(source)
    files_df = list_files(spark, table_path or source).withColumn(
        "modified", unix_millis("modificationTime")
    )
    pending = (
        files_df.join(manifest.read(), manifest.columns, "left_anti")
        .select(*manifest.columns)
        .toArrow()
        .sort_by("path")
    )
    file_sizes = pending["length"].to_numpy()
    batch_ids = (file_sizes.cumsum() - file_sizes) // batch_bytes
    for _, indices in groupby(range(len(pending)), batch_ids.__getitem__):
        batch_files = pending.take(list(indices))
        yield _read_files(
            spark, batch_files["path"].to_pylist(), table_schema, table_path
        )
        manifest.upsert(spark.createDataFrame(batch_files))


def _read_files(
    spark: SparkSession, paths: Sequence[str], table_schema: str, table_path: str | None
) -> DataFrame:
    paths = [_GLOB_METACHARACTERS.sub(r"\\\g<0>", path) for path in paths]
    if not table_path:
        return with_ordered_line_id(with_file_metadata(spark.read.text(paths)))
    # Set basePath to the table root so that Spark discovers the partition columns.
    read_options = (
        {"basePath": table_path} if Location(spark, table_path).is_folder() else {}
    )
    return spark.read.schema(table_schema).options(**read_options).parquet(*paths)
