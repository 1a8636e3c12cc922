"""The four standard reports on a video crawl.

Each report is written to its own directory under ``output`` as sorted ``label<TAB>value`` lines.
``rejected`` contains the lines that were too short, and ``chart`` contains the top five of ``avg_views``.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_from_unix_date, expr, lit

from tallymill.analytics.videos import TOP_N, REPORTS
from tallymill.jobs.together import run_concurrently
from tallymill.operators.ranking import top_n_by_metric, with_top_rank
from tallymill.operators.rejects import accepted, aggregate_with_rejects
from tallymill.scratch import new_scratch_path
from tallymill.sinks.keyed import TableSpec
from tallymill.sinks.quarantine import write_rejects
from tallymill.sinks.text import chart_data, read_key_values, write_key_values
from tallymill.sinks.versions import publish
from tallymill.sources.lines import read_lines
from tallymill.sources.tables import VIDEO_LINES_SCHEMA
from tallymill.sources.videos import (
    DEFAULT_GUARD,
    validate_video_lines,
    require_dates,
    with_guarded_measures,
)

CHARTED_REPORT = "avg_views"
_FINDINGS_LAYOUT = TableSpec(
    "crawl_date date, rank int, uploader string, uploads bigint, published_lines bigint, published_uploads bigint",
    keys=("crawl_date", "rank"),
)


def video_reports(
    spark: SparkSession,
    source: str,
    output: str,
    reports: Sequence[str],
    guard: str = DEFAULT_GUARD,
) -> DataFrame:
    """Write any of category_uploads, uploader_uploads, avg_views and view_rate in a single scan of a crawl.

    Returns each report's top five as ``report``, ``rank``, ``label`` and ``metric``.
    """
    top_dfs = []
    for name, report_df in _write_reports(
        spark, source, output, reports, guard
    ).items():
        label = REPORTS[name].label
        metric = REPORTS[name].metric
        top_df = top_n_by_metric(report_df, TOP_N, label, metric)
        top_dfs.append(
            top_df.select(lit(name), "rank", label, col(metric).cast("double"))
        )
    return reduce(DataFrame.union, top_dfs).toDF("report", "rank", "label", "metric")


def uploads_by_category(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the record count per category, and return the counts with the top five ranked."""
    report_df = _write_reports(spark, source, output, ["category_uploads"])[
        "category_uploads"
    ]
    return with_top_rank(
        report_df.select("category", "uploads"), TOP_N, "category", "uploads"
    )


def top_uploaders(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the record count per uploader, and return the top five uploaders."""
    report_df = _write_reports(spark, source, output, ["uploader_uploads"])[
        "uploader_uploads"
    ]
    return top_n_by_metric(
        report_df.select("uploader", "uploads"), TOP_N, "uploader", "uploads"
    )


def average_views(
    spark: SparkSession, source: str, output: str, guard: str = DEFAULT_GUARD
) -> DataFrame:
    """Write the average views per category and chart data for the top five, and return those five."""
    report_df = _write_reports(spark, source, output, ["avg_views"], guard)["avg_views"]
    return top_n_by_metric(
        report_df.select("category", "avg_views", "records"),
        TOP_N,
        "category",
        "avg_views",
    )


def viral_categories(
    spark: SparkSession, source: str, output: str, guard: str = DEFAULT_GUARD
) -> DataFrame:
    """Write each category's average views and view rate (views per day of age), and rank the top five by rate."""
    rate_count = count("view_rate").alias("with_rate")
    report_df = _write_reports(
        spark, source, output, ["avg_views", "view_rate"], guard, [rate_count]
    )["view_rate"]
    metrics_df = report_df.select("category", "avg_views", "with_rate", "avg_view_rate")
    return with_top_rank(metrics_df, TOP_N, "category", "avg_view_rate")


def publish_crawl_reports(
    spark: SparkSession, source: str, output: str, rejects: str
) -> DataFrame:
    """Publish the uploader counts for each crawl, oldest first, overwriting ``output`` each time.

    Each report is read back from ``output`` after it is published. Returns the top five uploaders per crawl, with
    the report's line count and total uploads. All crawls are aggregated in a single scan.
    """
    validated_df = validate_video_lines(
        require_dates(read_lines(spark, source, VIDEO_LINES_SCHEMA))
    )
    counts_df = aggregate_with_rejects(validated_df, ["crawl_date", "uploader"])
    write_rejects(counts_df, rejects, "crawl_date")
    results_table = _FINDINGS_LAYOUT.at(spark, new_scratch_path(spark))
    for (epoch_day,) in sorted(
        counts_df.selectExpr("unix_date(crawl_date)").distinct().collect()
    ):
        crawl_date = date_from_unix_date(lit(epoch_day))
        write_key_values(
            accepted(counts_df).filter(col("crawl_date") == crawl_date),
            "uploader",
            "records",
            output,
        )
        report_df = read_key_values(spark, output, "uploader", "uploads", "bigint")
        totals = report_df.agg(
            expr(
                "struct(count(*) AS published_lines, sum(uploads) AS published_uploads)"
            )
        ).scalar()
        top_df = top_n_by_metric(report_df, TOP_N, "uploader", "uploads")
        results_table.upsert(
            top_df.withColumns({"crawl_date": crawl_date, "totals": totals}).select(
                "*", "totals.*"
            )
        )
    return results_table.read()


def _write_reports(
    spark: SparkSession,
    source: str,
    output: str,
    report_names: Sequence[str],
    guard: str = DEFAULT_GUARD,
    extra_aggregates: Sequence[Column] = (),
) -> dict[str, DataFrame]:
    """Write the named reports and return a DataFrame for each, with its labels and all requested metrics."""
    if not report_names or not set(report_names) <= set(REPORTS):
        raise ValueError(
            f"name one or more of the reports {', '.join(REPORTS)}; got {list(report_names)}"
        )
    reports = {name: REPORTS[name] for name in report_names}
    dimensions = sorted({report.label for report in reports.values()})
    aggregates = {report.metric: report.aggregate() for report in reports.values()}

    records_df = with_guarded_measures(
        validate_video_lines(read_lines(spark, source, VIDEO_LINES_SCHEMA)), guard
    )
    id_columns = [column for column in records_df.columns if column not in dimensions]
    unpivoted_df = records_df.unpivot(id_columns, dimensions, "dimension", "label")
    agg_df = aggregate_with_rejects(
        unpivoted_df, ["dimension", "label"], [*aggregates.values(), *extra_aggregates]
    )
    dimension_dfs = {
        d: agg_df.filter(col("dimension") == d).withColumnRenamed("label", d)
        for d in dimensions
    }
    report_dfs = {
        name: accepted(dimension_dfs[report.label]) for name, report in reports.items()
    }

    write_tasks = [
        partial(write_rejects, dimension_dfs[dimensions[0]], f"{output}/rejected")
    ]
    for name, report in reports.items():
        non_null_df = report_dfs[name].dropna(subset=report.metric)
        write_tasks.append(
            partial(
                write_key_values,
                non_null_df,
                report.label,
                report.metric,
                f"{output}/{name}",
            )
        )
        if name == CHARTED_REPORT:
            chart_df = chart_data(non_null_df, TOP_N, report.label, report.metric)
            write_tasks.append(
                partial(publish, spark, f"{output}/chart", chart_df.write.json)
            )
    run_concurrently(spark, *write_tasks)
    return report_dfs
