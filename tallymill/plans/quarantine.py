"""Query for the rows that the batch jobs reject, across all their source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.quarantine import quarantine_rejects
from tallymill.scratch import new_scratch_path
from tallymill.sources.tables import table_path


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid video lines, user lines and sales rows, and return the rejection reason for each."""
    crawl_path, dump_path, cells_path = (
        table_path(data_dir, name)
        for name in ("video_lines", "user_lines", "sales_cells")
    )
    return quarantine_rejects(
        spark, crawl_path, dump_path, cells_path, new_scratch_path(spark)
    ).select("source", "item", "reason")
