"""Test that streaming results do not depend on how input is batched or when a query is stopped."""

import json
import random
import shutil
import threading
import time
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pytest

from tallymill.plans import messages as message_plans
from tallymill.plans import messages_sql, sales_sql
from tallymill.plans import sales as sales_plans
from tallymill.sinks.versions import VersionedDirectory, get_published_path
from tallymill.sources import streams
from tallymill.streaming import halving, ledger, messages
from tallymill.streaming.runner import Pace
from tallymill.streaming.sales import track_daily_sales
from tallymill.streaming.users import track_dump_changes, track_top_reputations
from tests.awkward import EDGE_CASE_ROWS, MAX_BIGINT
from tests.building import (
    FIRST_BATCH_ID,
    add_file,
    make_message,
    add_line_ids,
    make_user_line,
)
from tests.comparing import assert_matches_sql, assert_rows
from tests.generator import growing_capture

ONE_FILE_AT_A_TIME = Pace(max_files=1)


class StreamTestCase(NamedTuple):
    job: Callable
    table: str
    sql: str


def _run_window_means(spark, source, target, checkpoint, **options):
    return messages.window_means(
        spark, source, target, f"{target}-untimely", checkpoint, **options
    )


def _write_old_dump(source: str) -> str:
    old_dump = Path(source).with_name("old_user_lines.parquet")
    if not old_dump.exists():
        add_file(old_dump.parent, "old_user_lines", EDGE_CASE_ROWS["old_user_lines"])
    return str(old_dump)


def _run_top_reputations(spark, source, target, checkpoint, **options):
    return track_top_reputations(
        spark, [_write_old_dump(source), source], target, checkpoint, **options
    )


def _run_dump_changes(spark, source, target, checkpoint, **options):
    """Track dump changes, marking the dump complete if options are given: only a test's final run passes `pace`."""
    return track_dump_changes(
        spark,
        _write_old_dump(source),
        source,
        target,
        checkpoint,
        bool(options),
        **options,
    )


def _split_into_batches(table: str) -> list[list[tuple]]:
    """Split messages in order, with boundaries between duplicates and within a burst. Split other rows round-robin."""
    rows = EDGE_CASE_ROWS[table]
    return (
        [rows[:4], rows[4:19], rows[19:]]
        if table == "topic_messages"
        else [rows[::3], rows[2::3], rows[1::3]]
    )


@pytest.fixture
def places(tmp_path) -> tuple[str, str]:
    return str(tmp_path / "target"), str(tmp_path / "checkpoint")


def test_new_checkpoint_restarts_averages_in_existing_target(spark, tmp_path, places):
    target, checkpoint = places
    first_source = add_file(
        tmp_path / "earlier", "topic_messages", [make_message(0, 0, "a a a b")]
    )
    second_source = add_file(
        tmp_path / "later", "topic_messages", [make_message(0, 10, "a")]
    )
    halving.average_word_counts(spark, first_source, target, checkpoint)
    assert_rows(
        halving.average_word_counts(spark, second_source, target, f"{checkpoint}-new"),
        [("a", 1.0), ("b", 1.0)],
    )


def test_empty_source_creates_empty_target(spark, tmp_path, places):
    (tmp_path / "topic").mkdir()
    assert_rows(
        halving.average_word_counts(spark, str(tmp_path / "topic"), *places), []
    )
    assert halving.WORD_AVERAGES.at(spark, places[0]).exists()


def _write_interleaved_shards(directory: Path) -> str:
    """Write four shard files covering the same five minutes, with bursts, gaps and duplicates in non-adjacent files."""
    rng = random.Random(1)
    redelivered = make_message(0, 100, "a,3 b,20 a,1", shard=9)
    for shard in range(4):
        seconds = sorted(rng.uniform(0, 300) for _ in range(25))
        payloads = [
            f"{rng.choice('aabc')},{rng.randrange(2)} " * rng.choice([1, 1, 1, 2, 7])
            for _ in seconds
        ]
        rows = [
            make_message(offset, *event, shard)
            for offset, event in enumerate(zip(seconds, payloads))
        ]
        source = add_file(
            directory,
            "topic_messages",
            [*rows[3 * shard :], *[redelivered] * (shard % 2)],
        )
    return source


def test_writes_only_changed_words_and_assigns_late_message_to_event_time_batch(
    spark, tmp_path, places
):
    add_file(
        tmp_path,
        "topic_messages",
        [make_message(0, 0, "a a a a b"), make_message(1, 4, "a")],
    )
    source = add_file(tmp_path, "topic_messages", [make_message(0, 2, "a", shard=1)])
    averages_df = halving.average_word_counts(
        spark, source, *places, pace=ONE_FILE_AT_A_TIME
    )
    assert_rows(averages_df, [("a", 1.75), ("b", 1.0)])
    assert_rows(
        spark.read.parquet(get_published_path(spark, places[0])).select("word"),
        [("a",)],
    )
    recomputed_df = spark.read.parquet(
        get_published_path(spark, f"{places[1]}/history")
    ).select("batch_id")
    assert_rows(
        recomputed_df,
        zip([FIRST_BATCH_ID + 1, FIRST_BATCH_ID + 2, halving.CURRENT_STATE_BATCH_ID]),
    )


def test_word_run_ends_after_one_minute_gap_unless_late_message_fills_it(
    spark, tmp_path, places
):
    def assert_runs(runs: list[tuple]) -> None:
        expected = [
            (word, FIRST_BATCH_ID + first, FIRST_BATCH_ID + last, *rest)
            for word, first, last, *rest in runs
        ]
        assert_rows(
            halving.record_word_runs(spark, source, *places, pace=ONE_FILE_AT_A_TIME),
            expected,
        )

    add_file(
        tmp_path,
        "topic_messages",
        [make_message(0, 0, "gone"), make_message(1, 2, "kept kept kept")],
    )
    source = add_file(tmp_path, "topic_messages", [make_message(3, 63, "gone kept")])
    assert_runs(
        [("gone", 0, 0, 1, 1.0), ("gone", 31, 31, 1, 1.0), ("kept", 1, 31, 4, 2.0)]
    )
    add_file(
        tmp_path, "topic_messages", [make_message(0, 30, "gone gone gone", shard=1)]
    )
    assert_runs([("gone", 0, 31, 5, 1.5), ("kept", 1, 31, 4, 2.0)])


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (message_plans.word_averages_job, messages_sql.WORD_AVERAGES_JOB),
        (sales_plans.streamed_daily_sales, sales_sql.STREAMED_DAILY_SALES),
    ],
    ids=["sorted", "dealt"],
)
def test_table_over_size_limit_is_streamed_in_multiple_micro_batches(
    spark, sample_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(
        streams,
        "DELIVERY_BYTES_PER_CORE",
        100_000 // spark.sparkContext.defaultParallelism,
    )
    original_add = VersionedDirectory.add
    labels = set()

    def add_and_record_label(*args, label="", **kwargs):
        labels.add(label)
        return original_add(*args, label=label, **kwargs)

    monkeypatch.setattr(VersionedDirectory, "add", add_and_record_label)
    assert_matches_sql(query(spark, sample_dir), sample_dir, sql)
    assert len(labels - {""}) > 1


def test_ledger_splits_large_file_into_batches_within_max_rows(spark, tmp_path, places):
    source = add_file(
        tmp_path,
        "topic_messages",
        [make_message(n, 50 - n, None, shard=n % 2) for n in range(25)],
    )
    result_df = ledger.keep_offset_ledger(spark, source, *places, max_rows=10)
    assert_matches_sql(result_df, str(tmp_path), messages_sql.OFFSET_LEDGER)
    assert_rows(
        ledger.DELIVERIES.at(spark, f"{places[0]}/deliveries")
        .read()
        .select("rows_read"),
        zip([10, 10, 5]),
    )


def test_dump_changes_retract_reverted_updates_and_defer_removals_until_complete(
    spark, tmp_path, places
):
    old_dump = add_file(
        tmp_path,
        "old_user_lines",
        add_line_ids(
            [make_user_line(1, 10), make_user_line(2, 20), make_user_line(3, 30)]
        ),
    )
    source = add_file(
        tmp_path,
        "user_lines",
        [
            (5, make_user_line(1, 11)),
            (6, make_user_line(2, 20, Location="")),
            (7, make_user_line(4, 1)),
        ],
    )
    retained_changes = [(2, "changed", 20, 20), (4, "added", None, 1)]
    assert_rows(
        track_dump_changes(spark, old_dump, source, *places),
        [(1, "changed", 10, 11), *retained_changes],
    )
    add_file(
        tmp_path,
        "user_lines",
        [(9, make_user_line(1, "+010")), (1, make_user_line(4, 99)), (2, "</users>")],
    )
    assert_rows(
        track_dump_changes(spark, old_dump, source, *places, complete=True),
        [*retained_changes, (3, "removed", 30, None)],
    )


def test_untimely_messages_go_to_side_output(spark, awkward_dir, places):
    _run_window_means(spark, f"{awkward_dir}/topic_messages.parquet", *places)
    assert_rows(
        spark.read.parquet(f"{places[0]}-untimely").select("msg_offset"),
        [(-70,), (64,), (200,)],
    )


def test_archive_and_dead_letters_are_separate_tables(spark, tmp_path, places):
    source = add_file(
        tmp_path,
        "topic_messages",
        [make_message(0, 0, "a,1"), make_message(1, 0, "a,"), make_message(2, 0, None)]
        * 50,
    )
    messages.archive_messages(spark, source, *places)
    for table, statuses in {
        "archive": ["valid"],
        "dead_letter": ["malformed", "empty"],
    }.items():
        assert_rows(
            spark.read.parquet(f"{places[0]}/{table}/*").select("status"), zip(statuses)
        )


def test_late_data_updates_cumulative_distinct_word_counts(spark, tmp_path, places):
    add_file(
        tmp_path,
        "topic_messages",
        [
            make_message(0, 0, "a b a"),
            make_message(1, 60, "b c"),
            make_message(2, 180, "d"),
        ],
    )
    add_file(tmp_path, "topic_messages", [make_message(3, 181, None)])
    source = add_file(
        tmp_path,
        "topic_messages",
        [make_message(0, 119, "e", shard=1), make_message(4, 240, "a")],
    )
    estimates_df = messages.estimate_distinct_words(
        spark, source, *places, pace=ONE_FILE_AT_A_TIME
    )
    by_minute_df = estimates_df.selectExpr(
        "minute(minute_start)", "words", "distinct_words", "distinct_so_far"
    )
    assert_rows(by_minute_df, [(0, 3, 2, 2), (1, 3, 3, 4), (3, 1, 1, 5), (4, 1, 1, 5)])


def test_high_cardinality_word_estimates_are_within_five_percent_after_restart(
    spark, tmp_path, places
):
    words = {0: range(60_000), 1: range(40_000, 130_000)}
    for shard in (0, 1):
        rows = [
            make_message(n, 60 * n, " ".join(map(str, words[n][shard::2])), shard=shard)
            for n in words
        ]
        estimates_df = messages.estimate_distinct_words(
            spark, add_file(tmp_path, "topic_messages", rows), *places
        )
    for row, (count, cumulative_count) in zip(
        sorted(estimates_df.collect()),
        [(60_000, 60_000), (90_000, 130_000)],
        strict=True,
    ):
        assert row.words == count and row[2:] == pytest.approx(
            (count, cumulative_count), rel=0.05
        )


def test_daily_sales_removes_date_without_sales_but_keeps_zero_total(
    spark, tmp_path, places
):
    add_file(
        tmp_path,
        "sales_cells",
        [("d1#a", "cf", "sales", 1, "5"), ("d2#a", "cf", "sales", 1, "5")],
    )
    source = add_file(
        tmp_path,
        "sales_cells",
        [("d1#a", "cf", "sales", 2, "void"), ("d2#a", "cf", "sales", 2, "0")],
    )
    assert_rows(
        track_daily_sales(spark, source, *places, pace=ONE_FILE_AT_A_TIME),
        [("d2", 0, 1)],
    )


def test_daily_sales_total_recovers_from_overflow(spark, tmp_path, places):
    add_file(
        tmp_path,
        "sales_cells",
        [(key, "cf", "sales", 1, str(MAX_BIGINT)) for key in ("d#a", "d#b")],
    )
    source = add_file(
        tmp_path,
        "sales_cells",
        [(key, "cf", "sales", 2, "-5") for key in ("d#a", "d#b")],
    )
    assert_rows(
        track_daily_sales(spark, source, *places, pace=ONE_FILE_AT_A_TIME),
        [("d", -10, 2)],
    )


def test_unchanged_user_enters_top_ten_when_top_user_loses_reputation(
    spark, tmp_path, places
):
    add_file(
        tmp_path,
        "user_lines",
        add_line_ids([make_user_line(n, n) for n in range(1, 12)]),
    )
    source = add_file(tmp_path, "user_lines", [(20, make_user_line(11, 0))])
    top_users_df = track_top_reputations(
        spark, [source], *places, pace=ONE_FILE_AT_A_TIME
    )
    assert_rows(top_users_df, [(11 - n, n, n) for n in range(1, 11)])


def test_stream_messages_rejects_generate_scheme(spark):
    with pytest.raises(Exception, match='No FileSystem for scheme "generate"'):
        streams.stream_messages(spark, "generate://2000")


@pytest.fixture
def live_capture(spark, tmp_path):
    with growing_capture(spark, str(tmp_path / "capture"), 2000) as capture:
        yield capture


def test_follow_mode_processes_generated_messages_until_stopped(
    spark, places, live_capture
):
    job_thread = threading.Thread(
        target=messages.mean_by_key,
        args=(spark, live_capture, *places, Pace(follow=True)),
    )
    job_thread.start()
    table = messages.KEY_MEANS.at(spark, places[0])
    deadline = time.monotonic() + 120
    try:
        while table.read().count() < 26 and time.monotonic() < deadline:
            time.sleep(0.5)
        assert job_thread.is_alive()
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()
    assert table.read().filter("lowest >= 0 AND highest <= 25").count() == 26
