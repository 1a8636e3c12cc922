import json
import random
import statistics
from datetime import date, timedelta

import numpy as np
import pytest

from tallymill.jobs import models
from tallymill.plans import sales, videos
from tallymill.sinks.versions import get_published_path
from tallymill.sources.tables import table_path
from tests.building import add_file, add_line_ids, make_video_row, write_tables
from tests.comparing import assert_rows


def _read_scores(spark, output) -> dict:
    return json.loads(
        spark.read.text(get_published_path(spark, f"{output}/scores")).first().value
    )


def test_regression_matches_least_squares_and_is_null_when_rank_deficient(
    spark, tmp_path
):
    rng = random.Random(0)
    sample = [
        (rng.randrange(2000), rng.randrange(900), rng.randrange(10**12))
        for _ in range(40)
    ]
    categories = {
        "fits": [*sample, ("n/a", 5, 5)],
        "flat": [(age, length, 99) for age, length, _ in sample],
        "too few": sample[:29],
        "one length": [(age, 60, views) for age, _, views in sample],
        "collinear": [(age, (age + 1) ** 2 - 1, views) for age, _, views in sample],
    }
    lines = [
        make_video_row(
            f"{category}{n}", category=category, age=age, length=length, views=views
        )
        for category, rows in categories.items()
        for n, (age, length, views) in enumerate(rows)
    ]
    log_sample = np.log1p(np.array(sample, dtype=float))
    coefficients, squared_error, *_ = np.linalg.lstsq(
        np.c_[np.ones(40), log_sample[:, :2]], log_sample[:, 2], rcond=None
    )
    expected = [
        ("fits", 40, *coefficients, np.sqrt(squared_error[0] / 40)),
        ("flat", 40, np.log(100), 0.0, 0.0, 0.0),
        ("one length", 40, None, None, None, None),
        ("collinear", 40, None, None, None, None),
    ]
    assert_rows(
        videos.views_regression(
            spark, write_tables(tmp_path, video_lines=add_line_ids(lines))
        ),
        expected,
    )


def test_category_classifier_outperforms_constant_baseline(spark, sample_dir, tmp_path):
    predictions = models.fill_categories(
        spark, table_path(sample_dir, "video_lines"), str(tmp_path)
    ).collect()
    accuracy = statistics.mean(
        row.category == row.predicted for row in predictions if row.category
    )
    scores = _read_scores(spark, tmp_path)
    assert all(row.predicted for row in predictions)
    assert (
        accuracy == pytest.approx(scores["accuracy"])
        and accuracy > scores["baseline_accuracy"] + 0.3
    )


def test_holdout_categories_do_not_leak_into_training(spark, tmp_path):
    lines = [
        (1, *make_video_row("known", "ann")),
        (2, *make_video_row("a", "bob", category="Secret", week=-1)),
    ]
    lines += [
        (5, *make_video_row("a", "bob", category="Secret", links=["b"])),
        (10, *make_video_row("b", "bob", category="Secret")),
    ]
    predictions_df = models.fill_categories(
        spark, add_file(tmp_path, "video_lines", lines), str(tmp_path / "output")
    )
    assert_rows(predictions_df, [("a", "Secret", "Songs"), ("b", "Secret", "Songs")])


def test_viral_videos_rank_above_non_viral_videos(spark, sample_dir, tmp_path):
    predictions = models.spot_viral_videos(
        spark, table_path(sample_dir, "video_lines"), str(tmp_path)
    ).collect()
    positive_scores, negative_scores = (
        [row.probability for row in predictions if row.viral is label]
        for label in (True, False)
    )
    auc = statistics.mean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert auc == pytest.approx(_read_scores(spark, tmp_path)["auc"]) and auc > 0.9
    assert all(0 <= row.probability <= 1 for row in predictions)


def test_virality_requires_over_one_percent_daily_growth_and_holds_out_every_fifth_first_observation(
    spark, tmp_path
):
    observations = {
        "fast": [(5, 0, 1000), (6, 1, 1071), (7, 2, 1071)],
        "on the line": [(10, 0, 1000), (11, 1, 1070), (12, 2, 9000)],
        "after a gap": [(14, 0, 1), (15, 0, 1000), (16, 1, "n/a"), (17, 2, 1100)],
        "seen once": [(20, 0, 1000)],
        "trains": [(21, 0, 10), (25, 1, 99)],
        "trains too": [(22, 0, 500), (30, 1, 500)],
    }
    lines = [
        (line_id, *make_video_row(video_id, views=views, week=week))
        for video_id in observations
        for line_id, week, views in observations[video_id]
    ]
    predictions_df = videos.predicted_virality(
        spark, write_tables(tmp_path, video_lines=lines)
    )
    assert_rows(
        predictions_df.drop("probability"),
        [("fast", True), ("on the line", False), ("after a gap", False)],
    )


def test_segment_features_count_each_video_once_and_only_if_latest_record_is_valid(
    spark, tmp_path
):
    lines = [
        make_video_row("a", length=1, views=1),
        make_video_row("a", length=10, views=100, week=1),
        make_video_row("b", length=15, views=1),
    ]
    lines += [
        make_video_row("c", "bob"),
        make_video_row("c", "bob", views="n/a", week=1),
        make_video_row("d", "", length=7, views=0),
    ]
    segments_df = videos.uploader_segments(
        spark, write_tables(tmp_path, video_lines=add_line_ids(lines))
    )
    assert_rows(
        segments_df.drop("segment"), [("ann", 2, 12.5, 50.5), ("", 1, 7.0, 0.0)]
    )


def test_segments_are_compact_and_assign_uploaders_to_nearest_centroid(
    spark, sample_dir
):
    rows = videos.uploader_segments(spark, sample_dir).collect()
    points = np.log1p([row[1:4] for row in rows])
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("views", [[], [5, 5], [5, 5000]])
def test_segmentation_handles_fewer_distinct_uploaders_than_segments(
    spark, tmp_path, views
):
    lines = [
        make_video_row(f"v{n}", f"uploader{n}", views=count)
        for n, count in enumerate(views)
    ]
    rows = videos.uploader_segments(
        spark, write_tables(tmp_path, video_lines=add_line_ids(lines))
    ).collect()
    assert len(rows) == len(views) and len({row.segment for row in rows}) == len(
        set(views)
    )


def test_forecast_learns_weekly_seasonality_without_holdout_leakage(spark, tmp_path):
    def run_forecast(name: str, holdout_factor: int):
        rng, cells = random.Random(0), [
            ("20250102#s0#typo", "cf", "sales", 1, "3000000000")
        ]
        for day in range(84):
            for store in range(12):
                amount = round(1000 * (1 + day % 7 / 3) * rng.uniform(0.9, 1.1))
                amount *= holdout_factor if day >= 70 else 1
                cells.append(
                    (
                        f"{date(2025, 1, 1) + timedelta(day):%Y%m%d}#s{store}#1",
                        "cf",
                        "sales",
                        1,
                        str(amount),
                    )
                )
        cells.append(("20250325#new#1", "cf", "sales", 1, "5"))
        source = add_file(tmp_path / name, "sales_cells", cells)
        return models.forecast_sales(
            spark, source, str(tmp_path / name / "output")
        ).drop("actual")

    assert_rows(
        run_forecast("usual", 1), map(tuple, run_forecast("changed", 50).collect())
    )
    scores = _read_scores(spark, tmp_path / "usual" / "output")
    assert (
        scores["held_out"] == 14 * 12 and scores["error"] < scores["baseline_error"] / 3
    )


def test_forecast_returns_last_fourteen_days_with_training_median_baseline(
    spark, tmp_path
):
    amounts = {
        "0101#s#1": 10,
        "0101#s#2": 5,
        "0106#s#1": 40,
        "0107#s#1": 7,
        "0120#s#1": 3,
        "0120#s#2": -5,
    }
    amounts |= {"0120#new#1": 9, "0230#s#1": 99, "0301##1": 99}
    cells = [
        (f"2025{key}", "cf", "sales", 1, str(amount)) for key, amount in amounts.items()
    ]
    forecasts_df = sales.store_forecasts(
        spark, write_tables(tmp_path, sales_cells=cells)
    )
    assert_rows(
        forecasts_df.drop("forecast"),
        [("s", date(2025, 1, 7), 7, 27.5), ("s", date(2025, 1, 20), -2, 27.5)],
    )
