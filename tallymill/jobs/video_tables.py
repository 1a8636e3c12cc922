"""Jobs that maintain tables derived from a video crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct, substring_index, xxhash64

from tallymill.analytics.sketches import build_crawl_sketches, estimate_distinct_counts
from tallymill.sinks.keyed import KeyedTable, TableSpec
from tallymill.sinks.quarantine import write_with_quarantine
from tallymill.sources.arrivals import read_new_line_files
from tallymill.sources.lines import read_lines, read_numbered_lines
from tallymill.sources.tables import VIDEO_LINES_SCHEMA
from tallymill.sources.videos import (
    RECENCY_COLUMNS,
    validate_video_lines,
    require_dates,
    parse_video_records,
    with_counts,
    with_typed_fields,
)

TYPED_VIDEOS = (
    "line_id bigint, crawl_date date, video_id string, uploader string, age double, category string, "
    "length double, views double, rating double, extra array<string>, n_fields int"
)
# "place" is the stored record's position within its crawl: the text file name, or the line id in a line table.
CURRENT_VIDEOS = TableSpec(
    "video_id string, uploader string, category string, views bigint, first_crawl date, last_crawl date, "
    "place struct<file_name: string, line_id: bigint>",
    keys=("video_id",),
)
# "part" is a digest of one input file's records for the category and crawl.
CRAWL_SKETCHES = TableSpec(
    "category string, crawl_date date, part string, records bigint, video_sketch binary, uploader_sketch binary",
    keys=("category", "crawl_date", "part"),
)


def load_videos(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load crawl lines into a typed table, quarantining lines that are too short alongside it."""
    validated_df = validate_video_lines(
        read_numbered_lines(spark, source, VIDEO_LINES_SCHEMA)
    )
    return write_with_quarantine(with_typed_fields(validated_df), TYPED_VIDEOS, output)


def merge_crawls(
    spark: SparkSession, source: str, target: str, bytes_per_commit: int = 2**40
) -> DataFrame:
    """Incrementally upsert crawl files into a table holding the latest state of each video.

    A ledger under ``target`` tracks merged files, so only new or modified ones are read. The merge is idempotent
    and order-independent, so a crawl can arrive in any number of parts and the job is safe to interrupt.
    """
    table = CURRENT_VIDEOS.at(spark, target)
    for batch_df in read_new_line_files(
        spark, source, VIDEO_LINES_SCHEMA, f"{target}/merged_files", bytes_per_commit
    ):
        _upsert_videos(table, parse_video_records(require_dates(batch_df)))
    table.create_if_missing()
    return table.read().drop("place")


def sketch_crawls(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Store sketches for each crawl, and estimate distinct videos and uploaders from all stored sketches.

    Sketches are built per input file and keyed by a content digest. New crawls and late-arriving lines can therefore
    be added incrementally, and a redelivered file is counted only once, even if it comes from another directory.
    """
    df = require_dates(read_lines(spark, source, VIDEO_LINES_SCHEMA))
    if "file_name" not in df.columns:
        df = df.select("*", col("_metadata.file_path").alias("file_name"))
    row_hash = xxhash64(
        "value",
        "line_id" if "line_id" in df.columns else substring_index("file_name", "/", -1),
    )
    digest = F.sum(row_hash.cast("decimal(20, 0)")).cast("string").alias("part")
    table = CRAWL_SKETCHES.at(spark, target)
    table.upsert(
        build_crawl_sketches(
            parse_video_records(df), ["file_name"], [digest]
        ).dropDuplicates(table.keys)
    )
    return estimate_distinct_counts(table.read())


def _upsert_videos(table: KeyedTable, records: DataFrame) -> None:
    """Upsert the latest record per video. On a tie, such as from a rewritten file, the incoming record wins."""
    file_name, line_id = (
        ("file_name", "NULL") if "file_name" in records.columns else ("NULL", "line_id")
    )
    position = expr(
        f"named_struct('file_name', string({file_name}), 'line_id', bigint({line_id})) AS place"
    )
    latest = max_by(
        struct("crawl_date", position, "uploader", "category", "views"),
        struct(*RECENCY_COLUMNS),
    )
    by_video = with_counts(records, "views").groupBy("video_id")
    updates_df = by_video.agg(F.min("crawl_date").alias("first"), latest.alias("new"))
    stored = "struct(stored.last_crawl AS crawl_date, stored.place, stored.uploader, stored.category, stored.views)"
    stored_is_newer = "stored.last_crawl > new.crawl_date OR stored.last_crawl = new.crawl_date AND stored.place > new.place"
    with table.matched(updates_df) as joined_df:
        merged_df = joined_df.withColumn(
            "state", expr(f"if({stored_is_newer}, {stored}, new)")
        ).selectExpr(
            "video_id",
            "state.*",
            "least(first, stored.first_crawl) AS first_crawl",
            "state.crawl_date AS last_crawl",
        )
        table.upsert(merged_df)
