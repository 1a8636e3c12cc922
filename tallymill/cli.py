"""Run one of the library's jobs or queries. The exit status is 1 on failure and 2 on invalid arguments."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import (
    models,
    quarantine,
    replay,
    sales,
    users,
    video_reports,
    video_tables,
    words,
)
from tallymill.plans.catalog import run_query
from tallymill.scratch import clear_scratch
from tallymill.session import build_session
from tallymill.sinks import versions
from tallymill.streaming import halving, messages
from tallymill.streaming.ledger import keep_offset_ledger
from tallymill.streaming.runner import Pace
from tallymill.streaming.sales import track_daily_sales
from tallymill.streaming.users import track_dump_changes, track_top_reputations
from tallymill.streaming.videos import track_category_views, track_uploaders
from tallymill.streaming.words import count_arriving_words

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame | None]

# Each job becomes a subcommand of the same name, with its parameters as options and its docstring as help text.
JOBS: tuple[Job, ...] = (
    words.count_words,
    video_reports.video_reports,
    video_reports.uploads_by_category,
    video_reports.top_uploaders,
    video_reports.average_views,
    video_reports.viral_categories,
    video_reports.publish_crawl_reports,
    video_tables.load_videos,
    video_tables.merge_crawls,
    video_tables.sketch_crawls,
    users.load_users,
    users.top_ten_users,
    users.export_user_cells,
    users.sync_users,
    users.refresh_leaderboard,
    sales.sum_sales,
    sales.merge_puts,
    sales.merge_and_sum,
    sales.report_sums,
    sales.update_sales_totals,
    quarantine.quarantine_rejects,
    replay.sort_capture,
    models.fill_categories,
    models.spot_viral_videos,
    models.forecast_sales,
    halving.average_word_counts,
    halving.average_pair_numbers,
    halving.alert_on_bursts,
    halving.record_word_runs,
    messages.capture_messages,
    messages.send_messages,
    messages.count_message_words,
    messages.count_batches,
    messages.mean_by_key,
    messages.window_means,
    messages.archive_messages,
    messages.estimate_distinct_words,
    keep_offset_ledger,
    count_arriving_words,
    track_category_views,
    track_uploaders,
    track_top_reputations,
    track_dump_changes,
    track_daily_sales,
    run_query,
)


def build_parser(jobs: Sequence[Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tallymill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print (default: 20)",
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the job selected by ``args``, print its output paths and first rows, and return an exit status."""
    options = dict(vars(args))
    job = options.pop("job")
    num_rows = options.pop("show")
    if "follow" in options:
        options["pace"] = Pace(
            options.pop("follow"), options.pop("max_files"), options.pop("max_bytes")
        )
    stdout_handler = logging.StreamHandler(sys.stdout)
    versions.log.setLevel(logging.INFO)
    versions.log.addHandler(stdout_handler)
    try:
        result = job(spark, **options)
        if result is not None and num_rows:
            result.show(num_rows, truncate=False)
    except ValueError as exc:
        log.error("%s refused its arguments: %s", job.__name__, exc)
        return 2
    except Exception:
        log.exception("%s failed", job.__name__)
        return 1
    finally:
        versions.log.removeHandler(stdout_handler)
    return 0


def main(argv: Sequence[str] | None = None, jobs: Sequence[Job] = JOBS) -> int:
    """Run one command in its own Spark session and clean up its scratch tables afterwards."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    spark = build_session(f"tallymill {args.job.__name__}")
    try:
        return run(spark, args)
    finally:
        clear_scratch(spark)
        spark.stop()


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.annotation is Pace:
        parser.add_argument(
            "--follow",
            action="store_true",
            help="keep running after what has arrived is done",
        )
        parser.add_argument(
            "--max-files", type=int, help="the most files to take into one micro-batch"
        )
        parser.add_argument(
            "--max-bytes",
            type=int,
            help="or the most bytes of files (default: 32 MB per core)",
        )
    elif parameter.annotation is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.annotation == Sequence[str]:
        parser.add_argument(option, nargs="+", required=True)
    elif parameter.default is parameter.empty:
        parser.add_argument(option, required=True)
    else:
        parser.add_argument(
            option,
            type=parameter.annotation,
            default=parameter.default,
            help="default: %(default)s",
        )
