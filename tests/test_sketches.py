"""Compare sketch estimates with exact values on inputs large enough to exceed sketch capacity."""

import math

from tallymill.analytics.sketches import (
    estimate_category_overlap,
    build_crawl_sketches,
    estimate_distinct_counts,
    find_frequent_words,
    estimate_view_quantiles,
)
from tallymill.jobs.video_tables import sketch_crawls
from tests.building import add_file, add_line_ids, make_video_row
from tests.comparing import assert_rows


def test_new_crawl_sketches_merge_with_stored_sketches(spark, tmp_path):
    target = str(tmp_path / "sketches")
    sketch_crawls(
        spark,
        add_file(
            tmp_path / "a",
            "video_lines",
            add_line_ids([make_video_row("", ""), make_video_row("v", "ann")]),
        ),
        target,
    )
    second_source = add_file(
        tmp_path / "b",
        "video_lines",
        add_line_ids([make_video_row("v", "bob", week=1)] * 2),
    )
    expected = [
        ("Songs", "2025-03-03", 2, 2, 2),
        ("Songs", "2025-03-10", 2, 1, 1),
        ("Songs", "all", 4, 2, 3),
    ]
    assert_rows(sketch_crawls(spark, second_source, target), expected)


def test_distinct_estimates_are_within_three_percent(spark):
    records_df = spark.range(300_000).selectExpr(
        "'c' AS category",
        "DATE'2025-03-03' + int(id / 150000) AS crawl_date",
        "id % 200000 AS video_id",
        "id % 9000 AS uploader",
    )
    for row in estimate_distinct_counts(build_crawl_sketches(records_df)).collect():
        assert math.isclose(
            row.videos, 200_000 if row.crawl == "all" else 150_000, rel_tol=0.03
        )
        assert math.isclose(row.uploaders, 9000, rel_tol=0.03)


def test_overlap_estimates_match_jaccard_similarity_within_tolerance(spark):
    uploaders = {
        "": range(3),
        "a": range(200_000),
        "b": range(100_000, 250_000),
        "c": range(200_000),
        "d": range(-9, 0),
    }
    bounds = [(category, ids[0], ids[-1]) for category, ids in uploaders.items()]
    bounds_df = spark.createDataFrame(bounds, "category string, a int, b int")
    overlaps = estimate_category_overlap(
        bounds_df.selectExpr("category", "explode(sequence(a, b)) AS uploader")
    ).collect()
    assert sorted(row[:2] for row in overlaps) == [
        (a, b) for a in uploaders for b in uploaders if a < b
    ]
    for a, b, overlap in overlaps:
        ids_a = set(uploaders[a])
        ids_b = set(uploaders[b])
        assert (
            0 <= overlap <= 1
            and abs(overlap - len(ids_a & ids_b) / len(ids_a | ids_b)) <= 0.02
        )


def test_quantile_rank_error_is_within_tolerance(spark):
    sizes = {"one": 1, "few": 7, "many": 200_000}
    sizes_df = spark.createDataFrame(sizes.items(), "category string, size int")
    ranks_df = sizes_df.selectExpr(
        "category", "explode(sequence(1, size)) AS n"
    ).repartition(8)
    invalid_df = spark.createDataFrame(
        [("few", "n/a"), ("none", "-1")], "category string, raw_views string"
    )
    quantiles = estimate_view_quantiles(
        invalid_df.union(ranks_df.selectExpr("category", "string(n * 4000000000)"))
    ).collect()
    assert len(quantiles) == 5 * len(sizes)
    for category, percentile, record_count, views in quantiles:
        assert record_count == sizes[category] and views % 4_000_000_000 == 0
        assert (
            abs(views // 4_000_000_000 - record_count * percentile / 100)
            <= 1 + record_count / 1000
        )


def test_blank_text_has_no_frequent_words(spark):
    assert_rows(
        find_frequent_words(spark.range(3).selectExpr("repeat(' ', int(id)) AS value")),
        [],
    )
