"""Test the physical plan properties and storage rules that jobs rely on to scale to large clusters."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import input_file_name

from tallymill.filesystem import Location
from tallymill.plans import links, sales, users, videos
from tallymill.scratch import materialize_and_clean_up, materialize, new_scratch_path
from tallymill.sources.lines import read_numbered_lines, read_ordered_lines
from tallymill.sources.tables import TEXT_LINES_SCHEMA


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query, mode: str = "simple") -> str:
        query(spark, sample_dir).explain(mode)
        return capsys.readouterr().out

    return explain


def test_top_n_applies_partial_limit_before_every_shuffle(plan_of):
    shuffle_inputs = re.findall(r"Exchange.*\n(.*)", plan_of(videos.fastest_videos))
    assert shuffle_inputs and all(
        re.search("WindowGroupLimit.*Partial", line) for line in shuffle_inputs
    )


def test_lines_are_parsed_once(plan_of):
    assert plan_of(videos.avg_views_by_category).count("split(") == 1
    assert plan_of(users.top_reputations).count("regexp_replace(") == 1


def test_sales_column_filter_is_pushed_down_to_scan(plan_of):
    plan = plan_of(sales.sales, "formatted")
    assert re.search(
        r"PushedFilters: .*EqualTo\(family,cf\), EqualTo\(qualifier,sales\)", plan
    )


def test_rollup_expands_only_preaggregated_rows(plan_of):
    downstream_plan, upstream_plan = plan_of(videos.crawl_rollup).split("Expand")
    assert "Exchange" in upstream_plan and "FileScan" not in downstream_plan


def test_sketches_are_paired_only_after_final_shuffle(plan_of):
    plan = plan_of(videos.category_overlap)
    assert plan.count("Generate inline") == 2 and plan.rindex(
        "Generate inline"
    ) < plan.index("Exchange")


@pytest.mark.parametrize(
    ("read", "stored_tables"), [(read_ordered_lines, 0), (read_numbered_lines, 1)]
)
def test_line_ids_follow_file_order_without_materializing_or_shuffling_text(
    spark, tmp_path, capsys, read, stored_tables
):
    (tmp_path / "b.txt").write_text("third\nfourth\n")
    (tmp_path / "a.txt").write_text("1st\n2nd\n")
    lines_df = read(spark, str(tmp_path), TEXT_LINES_SCHEMA)
    assert [row.value for row in lines_df.orderBy("line_id").collect()] == [
        "1st",
        "2nd",
        "third",
        "fourth",
    ]
    lines_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan text") == 1
        and plan.count("FileScan parquet") == stored_tables
    )
    assert not re.search(r"Exchange hash|FileScan parquet \[[^\]]*value", plan)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    file = materialize(spark.range(1)).select(input_file_name()).first()[0]
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_materialize_and_clean_up_deletes_only_its_intermediate_tables(spark):
    existing_df = materialize(spark.range(2))
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(existing_df.selectExpr("id + 1 AS id")))
        return intermediate_dfs[0].filter("id > 1")

    assert (
        materialize_and_clean_up(spark, compute).collect() == [(2,)]
        and existing_df.count() == 2
    )
    assert not any(
        Location(spark, file).is_file() for file in intermediate_dfs[0].inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session)
