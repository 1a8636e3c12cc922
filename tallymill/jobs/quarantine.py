"""Consolidated quarantine of all input records that the batch jobs reject."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallymill.operators.rejects import REJECTION_COLUMNS, aggregate_with_rejects
from tallymill.sinks.quarantine import write_rejects
from tallymill.sinks.versions import publish
from tallymill.sources.lines import read_numbered_lines
from tallymill.sources.sales import validate_sales_rows, read_cells
from tallymill.sources.tables import USER_LINES_SCHEMA, VIDEO_LINES_SCHEMA
from tallymill.sources.users import validate_user_lines
from tallymill.sources.videos import validate_video_lines

log = logging.getLogger(__name__)


def quarantine_rejects(
    spark: SparkSession, crawl: str, dump: str, cells: str, output: str
) -> DataFrame:
    """Write every invalid video line, user line and sales row with its rejection reason and content.

    The records are written to ``rejected`` under ``output``. Read, accepted and rejected counts
    per source are written to ``counts`` as JSON and logged.
    """
    validated_sources = {
        "video_lines": validate_video_lines(
            read_numbered_lines(spark, crawl, VIDEO_LINES_SCHEMA)
        ),
        "user_lines": validate_user_lines(
            read_numbered_lines(spark, dump, USER_LINES_SCHEMA)
        ),
        "sales_cells": validate_sales_rows(read_cells(spark, cells)),
    }
    validation_results = [
        df.select(lit(name).alias("source"), *REJECTION_COLUMNS)
        for name, df in validated_sources.items()
    ]
    aggregated = aggregate_with_rejects(
        reduce(DataFrame.union, validation_results), ["source"]
    )
    rejects = write_rejects(aggregated, f"{output}/rejected", "source")

    counts = aggregated.groupBy("source").agg(
        F.sum("records").alias("read"),
        expr("sum(if(reason IS NULL, records, 0))").alias("accepted"),
        expr("sum(if(reason IS NULL, 0, records))").alias("rejected"),
    )
    report = spark.read.text(publish(spark, f"{output}/counts", counts.write.json))
    for line in report.take(len(validated_sources)):
        log.info("checked %s", line.value)
    return rejects
