"""File-to-file tests for the batch jobs. Malformed lines are synthetic test data."""

import json
from pathlib import Path

import pytest

from tallymill import cli
from tallymill.jobs import quarantine, sales, users, video_reports, video_tables, words
from tallymill.plans import sales_sql, videos_sql
from tallymill.sinks.versions import get_published_path
from tallymill.sources.lines import read_lines
from tallymill.sources.tables import TEXT_LINES_SCHEMA, table_path
from tests.awkward import EDGE_CASE_ROWS
from tests.building import add_file, add_line_ids, make_user_line, make_video_row
from tests.comparing import assert_matches_sql, assert_rows


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def crawl(tmp_path) -> str:
    lines = [
        make_video_row("v1", "ann", age=100, views=1000),
        make_video_row("v2", "ann", age=50, views=3500),
        make_video_row("v3", "bob", age=7, views=800),
        make_video_row(
            "v4", '"cy"', age=20, category="Cartoons & Cinema", views=12_000_000
        ),
        make_video_row("v5", "ann", age="00", category="Arcade", views=50),
    ]
    return _write_text_file(
        tmp_path / "crawl.txt",
        [*[line for _, line in lines], "cut\tshort", "cut\tshort"],
    )


def _write_text_file(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def _written(spark, output: str) -> list[str]:
    return "".join(
        map(
            Path.read_text,
            sorted(Path(get_published_path(spark, output)).glob("part-*")),
        )
    ).splitlines()


def _read_published_output(spark, output: str):
    return spark.read.parquet(get_published_path(spark, output))


def test_word_counts_overwrite_previous_output(spark, tmp_path, output):
    words.count_words(spark, _write_text_file(tmp_path / "old.txt", ["stale"]), output)
    _write_text_file(tmp_path / "texts" / "a.txt", ["one fish two Fish", ""])
    _write_text_file(tmp_path / "texts" / "b.txt", ["fish,\tfish"])
    words.count_words(spark, str(tmp_path / "texts"), output)
    assert _written(spark, output) == [
        "Fish\t1",
        "fish\t2",
        "fish,\t1",
        "one\t1",
        "two\t1",
    ]


def test_reading_output_path_returns_only_latest_version(spark, tmp_path):
    output = str(tmp_path / "all reports+" / "words")
    for text in ("stale", "fresh"):
        words.count_words(
            spark, _write_text_file(tmp_path / f"{text}.txt", [text]), output
        )
    for location in (output, str(Path(output).parent)):
        assert_rows(
            read_lines(spark, location, TEXT_LINES_SCHEMA).select("value"),
            [("fresh\t1",)],
        )


def test_word_counts_preserve_leading_byte_order_mark(spark, tmp_path, output):
    source = add_file(
        tmp_path, "text_lines", [(1, "file", "\ufeffa \ufeffb \ufeffb \U0001f33f")]
    )
    assert_rows(
        words.count_words(spark, source, output),
        [("\ufeffa", 1), ("\ufeffb", 2), ("\U0001f33f", 1)],
    )


def test_parquet_source_requires_format_prefix(spark, tmp_path, output):
    parquet_path = str(tmp_path / "lines")
    spark.range(1).selectExpr("'one word' AS value").coalesce(1).write.parquet(
        parquet_path
    )
    with pytest.raises(Exception, match="is Parquet, not text"):
        words.count_words(spark, parquet_path, output)
    assert_rows(
        words.count_words(spark, f"parquet:{parquet_path}", output),
        [("one", 1), ("word", 1)],
    )


def test_video_reports_writes_all_reports_chart_and_rejects(spark, crawl, output):
    names = ["category_uploads", "uploader_uploads", "avg_views", "view_rate"]
    video_reports.video_reports(spark, crawl, output, names)
    assert _written(spark, f"{output}/category_uploads") == [
        "Arcade\t1",
        "Cartoons & Cinema\t1",
        "Songs\t3",
    ]
    assert _written(spark, f"{output}/uploader_uploads") == [
        '"cy"\t1',
        "ann\t3",
        "bob\t1",
    ]
    assert _written(spark, f"{output}/avg_views") == [
        "Arcade\t50.0",
        "Cartoons & Cinema\t1.2E7",
        "Songs\t1500.0",
    ]
    assert _written(spark, f"{output}/view_rate") == [
        "Cartoons & Cinema\t600000.0",
        "Songs\t40.0",
    ]
    chart = {
        "labels": ["Cartoons & Cinema", "Songs", "Arcade"],
        "values": [12e6, 1500, 50],
    }
    assert list(map(json.loads, _written(spark, f"{output}/chart"))) == [chart]
    assert_rows(
        _read_published_output(spark, f"{output}/rejected"),
        [(f"file:{crawl}", "too_few_fields", "cut\tshort", 2)],
    )


@pytest.mark.parametrize("names", [[], ["avg_views", "avg_view"]])
def test_invalid_report_names_raise_before_writing_output(spark, crawl, output, names):
    with pytest.raises(ValueError, match="name one or more"):
        video_reports.video_reports(spark, crawl, output, names)
    assert not Path(output).exists()


@pytest.mark.parametrize(
    ("load", "table"),
    [(video_tables.load_videos, "video_lines"), (users.load_users, "user_lines")],
)
def test_load_stores_every_line_as_accepted_or_rejected(
    spark, awkward_dir, output, load, table
):
    accepted_ids = {
        row.line_id
        for row in load(spark, table_path(awkward_dir, table), output)
        .select("line_id")
        .collect()
    }
    rejects_df = (
        _read_published_output(spark, output)
        .filter("outcome = 'rejected' AND reason IS NOT NULL")
        .select("item", "content")
    )
    assert_rows(
        rejects_df,
        [
            (str(row[0]), row[-1])
            for row in EDGE_CASE_ROWS[table]
            if row[0] not in accepted_ids
        ],
    )


def test_merge_crawls_resumes_after_failure_and_handles_out_of_order_and_late_data(
    spark, tmp_path, output, monkeypatch
):
    newest_first = sorted(
        EDGE_CASE_ROWS["video_lines"], key=lambda line: line[1], reverse=True
    )
    for line in newest_first[:2]:
        source = add_file(tmp_path, "video_lines", [line])
    original_upsert = video_tables._upsert_videos
    upsert_calls = []

    def fail_on_second_call(*args):
        upsert_calls.append(args)
        if len(upsert_calls) == 2:
            raise RuntimeError("made-up stop")
        return original_upsert(*args)

    monkeypatch.setattr(video_tables, "_upsert_videos", fail_on_second_call)
    with pytest.raises(RuntimeError):
        video_tables.merge_crawls(spark, source, output, bytes_per_commit=1)
    video_tables.merge_crawls(spark, source, output, bytes_per_commit=1)
    assert len(upsert_calls) == 3

    add_file(tmp_path, "video_lines", newest_first[2:])
    assert_matches_sql(
        video_tables.merge_crawls(spark, source, output),
        str(tmp_path),
        videos_sql.CURRENT_VIDEOS,
    )
    assert [len(records_df.inputFiles()) for _, records_df in upsert_calls] == [1] * 4


@pytest.mark.parametrize("order", ["ab", "bab"])
def test_equal_length_crawl_parts_match_full_crawl_when_reordered_or_replayed(
    spark, tmp_path, output, order
):
    lines = add_line_ids(
        [
            make_video_row("v", "early"),
            make_video_row("a"),
            make_video_row("v", "late"),
            make_video_row("b"),
        ]
    )
    part_paths = {
        name: add_file(tmp_path / name, "video_lines", part)
        for name, part in zip("ab", (lines[:2], lines[2:]))
    }
    for name in order:
        videos_df = video_tables.merge_crawls(spark, part_paths[name], output)
        estimates_df = video_tables.sketch_crawls(
            spark, part_paths[name], f"{output}-sketches"
        )
    assert_rows(
        videos_df.select("video_id", "uploader"),
        [("v", "late"), ("a", "ann"), ("b", "ann")],
    )
    assert_rows(
        estimates_df, [("Songs", crawl, 4, 3, 3) for crawl in ("2025-03-03", "all")]
    )


def test_crawl_text_files_merge_in_name_order_regardless_of_arrival_order(
    spark, tmp_path, output
):
    for name, uploaders in (
        ("2025-03-03 [b].txt", ["first", "last"]),
        ("2025-03-03 [a].txt", ["earlier"] * 3),
    ):
        _write_text_file(
            tmp_path / "crawls" / name,
            [make_video_row("v", uploader)[1] for uploader in uploaders],
        )
        videos_df = video_tables.merge_crawls(spark, str(tmp_path / "crawls"), output)
    assert_rows(videos_df.select("uploader"), [("last",)])


def test_merge_crawls_rejects_undated_file(spark, crawl, output):
    with pytest.raises(Exception, match="needs its date"):
        video_tables.merge_crawls(spark, crawl, output)


def test_top_ten_from_text_dump_is_idempotent(spark, tmp_path, output):
    dump = _write_text_file(
        tmp_path / "users.xml",
        [
            "<users>",
            make_user_line(2, 900),
            make_user_line(3, 900),
            make_user_line(-1, 1),
            make_user_line("x", 7000),
        ],
    )
    expected = [
        (900, "id", 3, 1),
        (900, "rep", 900, 1),
        (1, "id", -1, 2),
        (1, "rep", 1, 2),
    ]
    for _ in range(2):
        assert_rows(
            users.top_ten_users(spark, dump, output, f"{output}-rejects").drop(
                "family"
            ),
            expected,
        )
    rejects_df = _read_published_output(spark, f"{output}-rejects").select(
        "reason", "content"
    )
    assert_rows(
        rejects_df, [("not_a_row", "<users>"), ("bad_id", make_user_line("x", 7000))]
    )


def test_exported_cells_are_sorted_across_files(spark, sample_dir, output):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    users.export_user_cells(session, table_path(sample_dir, "user_lines"), output)
    cells_df = _read_published_output(spark, output).select(
        "_metadata.file_name", "_metadata.row_index", "row_key", "qualifier"
    )
    cells_in_file_order = sorted(cells_df.collect())
    assert cells_in_file_order[0].file_name != cells_in_file_order[-1].file_name
    assert cells_in_file_order == sorted(
        cells_in_file_order, key=lambda cell: (cell.row_key, cell.qualifier)
    )


def test_sync_users_matches_new_dump_and_is_idempotent(spark, awkward_dir, output):
    old_dump = table_path(awkward_dir, "old_user_lines")
    new_dump = table_path(awkward_dir, "user_lines")
    for dump, target in (
        (old_dump, output),
        (new_dump, output),
        (new_dump, f"{output}-direct"),
    ):
        users.sync_users(spark, dump, target)
    assert_rows(users.sync_users(spark, new_dump, output), [])
    expected_df = users.USERS_LAYOUT.at(spark, f"{output}-direct").read()
    assert_rows(
        users.USERS_LAYOUT.at(spark, output).read(), map(tuple, expected_df.collect())
    )


def test_refresh_leaderboard_removes_stale_rows(spark, tmp_path, output):
    users.refresh_leaderboard(
        spark,
        _write_text_file(
            tmp_path / "old.xml", [make_user_line(n, 9) for n in (1, 2, 3)]
        ),
        output,
    )
    users.refresh_leaderboard(
        spark,
        _write_text_file(
            tmp_path / "new.xml",
            [make_user_line(4, 70), make_user_line(3, 5), make_user_line(4, 5)],
        ),
        output,
    )
    assert_rows(
        users.LEADERBOARD_LAYOUT.at(spark, output).read(), [(1, 3, 5), (2, 4, 5)]
    )


def test_sum_sales_is_idempotent(spark, tmp_path, output):
    cells = [
        ("d1#a", "sales", "70"),
        ("d1#b", "sales", "1.5"),
        ("d2#a", "note", "hi"),
        ("#a", "sales", "5"),
    ]
    source = add_file(
        tmp_path,
        "sales_cells",
        [(key, "cf", qualifier, 1, value) for key, qualifier, value in cells],
    )
    for _ in range(2):
        assert_rows(
            sales.sum_sales(spark, source, output, f"{output}-rejects"),
            [("d1", "cf", "sum", 70)],
        )
    rejects_df = _read_published_output(spark, f"{output}-rejects").drop("copies")
    assert_rows(
        rejects_df,
        [
            ("d1#b", "bad_sales", "1.5"),
            ("d2#a", "no_sales", None),
            ("#a", "empty_date", "5"),
        ],
    )


def _write_split_sales_log(directory: Path) -> list[str]:
    log = sorted(EDGE_CASE_ROWS["sales_puts"], key=lambda put: put[0])
    halves = {"first": log[: len(log) // 2], "second": log[len(log) // 2 :]}
    return [
        add_file(directory / name, "sales_puts", puts) for name, puts in halves.items()
    ]


def test_incremental_merge_matches_full_log_and_replay_writes_nothing(
    spark, awkward_dir, tmp_path, output
):
    first_log, second_log = _write_split_sales_log(tmp_path)
    sales.merge_puts(spark, table_path(awkward_dir, "sales_cells"), first_log, output)
    for _ in range(2):
        assert_matches_sql(
            sales.merge_puts(spark, output, second_log, output),
            awkward_dir,
            sales_sql.MERGED_CELLS,
        )
    assert_rows(_read_published_output(spark, output), [])


def test_merge_puts_writes_only_changed_cells_and_is_readable_by_sum_sales(
    spark, tmp_path, output
):
    source = add_file(
        tmp_path,
        "sales_cells",
        [(f"d#{name}", "cf", "sales", 5, "10") for name in "abc"],
    )
    puts = [
        (f"d#{name}", "cf", "sales", version, "1")
        for name, version in zip("abz", (4, 5, 1))
    ]
    sales.merge_puts(
        spark, source, add_file(tmp_path, "sales_puts", add_line_ids(puts)), output
    )
    assert_rows(
        _read_published_output(spark, output).select("row_key", "outcome"),
        [("d#b", "updated"), ("d#z", "inserted")],
    )
    assert_rows(
        sales.sum_sales(spark, output, f"{output}-sums", f"{output}-rejects"),
        [("d", "cf", "sum", 22)],
    )


def test_merge_and_sum_matches_sql_for_split_logs_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    logs = _write_split_sales_log(tmp_path)
    output_paths = [str(tmp_path / name) for name in ("sales", "daily", "rejects")]
    initial_paths = [
        table_path(awkward_dir, name) for name in ("sales_cells", "prior_day_cells")
    ]
    for _ in range(2):
        report_df = sales.merge_and_sum(spark, logs, *output_paths, *initial_paths)
        assert_matches_sql(report_df, awkward_dir, sales_sql.MERGED_AND_SUMMED)


def test_sales_totals_accumulate_across_logs(spark, tmp_path, output):
    source = add_file(tmp_path, "sales_cells", [("d#a", "cf", "sales", 1, "10")])
    for receipt, amount in (("b", "5"), ("c", "1")):
        log = add_file(
            tmp_path / receipt,
            "sales_puts",
            [(1, f"d#{receipt}", "cf", "sales", 1, amount)],
        )
        totals_df = sales.update_sales_totals(spark, source, log, output)
    assert_rows(totals_df, [("d", 15, 16, True)])


@pytest.mark.parametrize("filters", [1, 64])
def test_update_sales_totals_changes_only_affected_dates_and_is_idempotent(
    spark, awkward_dir, output, monkeypatch, filters
):
    monkeypatch.setattr(sales, "MOST_PREFIX_FILTERS", filters)
    inputs = table_path(awkward_dir, "sales_cells"), table_path(
        awkward_dir, "sales_puts"
    )
    assert_matches_sql(
        sales.update_sales_totals(spark, *inputs, output),
        awkward_dir,
        sales_sql.UPDATED_TOTALS,
    )
    affected_dates = [
        "20250101",
        "20250102",
        "20250103",
        "20990101",
        "20990102",
        "202501",
    ]
    assert_rows(
        _read_published_output(spark, output).select("sale_date"), zip(affected_dates)
    )
    rerun_df = sales.update_sales_totals(spark, *inputs, output)
    assert_rows(
        rerun_df.filter(
            "old_total IS DISTINCT FROM new_total OR sale_date = '20250103'"
        ),
        [],
    )


def test_quarantine_counts_reconcile_with_input(spark, awkward_dir, output):
    names = ["video_lines", "user_lines", "sales_cells"]
    rejects_df = quarantine.quarantine_rejects(
        spark, *[table_path(awkward_dir, name) for name in names], output
    )
    reject_counts = dict(rejects_df.groupBy("source").count().collect())
    input_counts = {name: len(EDGE_CASE_ROWS[name]) for name in names}
    input_counts["sales_cells"] = len(
        {key for key, family, *_ in EDGE_CASE_ROWS["sales_cells"] if family == "cf"}
    )
    counts = sorted(
        tuple(json.loads(line).values()) for line in _written(spark, f"{output}/counts")
    )
    assert counts == sorted(
        (
            name,
            input_counts[name],
            input_counts[name] - reject_counts[name],
            reject_counts[name],
        )
        for name in names
    )


def _run_cli(spark, command: str) -> int:
    return cli.run(spark, cli.build_parser().parse_args(command.split()))


def test_cli_runs_jobs_queries_and_streams(spark, crawl, awkward_dir, output, capsys):
    assert (
        _run_cli(
            spark,
            f"video-reports --source {crawl} --output {output} --reports avg_views --guard numeric",
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "1766.66" in stdout
        and f"published {get_published_path(spark, f'{output}/avg_views')}" in stdout
    )
    assert (
        _run_cli(
            spark,
            f"run-query --name words.word_counts --data-dir {awkward_dir} --output {output}/q",
        )
        == 0
    )
    assert _read_published_output(spark, f"{output}/q").columns == [
        "word",
        "occurrences",
    ]
    assert (
        _run_cli(
            spark,
            f"track-category-views --source {crawl} --target {output}/s --checkpoint {output}/c",
        )
        == 0
    )
    assert "1500.0" in capsys.readouterr().out


def test_cli_exits_nonzero_on_failure(spark, tmp_path, output):
    assert (
        _run_cli(spark, f"count-words --source {tmp_path}/missing --output {output}")
        == 1
    )
    assert (
        _run_cli(
            spark, f"run-query --name no.such --data-dir {tmp_path} --output {output}"
        )
        == 2
    )
    with pytest.raises(SystemExit, match="2"):
        _run_cli(spark, "count-words")
    assert not Path(output).exists()
