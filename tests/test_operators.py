import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tallymill.operators.cells import pivot_column_family, unpivot_to_cells
from tallymill.operators.halving import (
    RESCALE_INTERVAL,
    compute_halving_summaries,
    with_halving_average,
)
from tallymill.operators.ranking import (
    top_distinct_scores,
    top_n_by_metric,
    with_top_rank,
)
from tallymill.operators.running import with_running_totals
from tallymill.operators.skew import SaltingPlan, salted_join
from tests.comparing import assert_rows


def _exponential_moving_average(values):
    return list(
        accumulate(map(float, values), lambda average, value: (average + value) / 2)
    )


def test_rankings_break_ties_and_skip_null_metrics(spark):
    metrics = {"b": 5, "a": 5, "c": None, "d": 12_000_000, "e": -1}
    df = spark.createDataFrame(metrics.items(), "label string, n long")
    assert_rows(
        top_n_by_metric(df, 2, "label", "n"), [(1, "d", 12_000_000), (2, "a", 5)]
    )
    assert_rows(
        with_top_rank(df, 5, "label", "n").drop("n"),
        [("d", 1), ("a", 2), ("b", 3), ("e", 4), ("c", None)],
    )
    assert_rows(
        top_distinct_scores(df, 3, "n", "label"),
        [(1, 12_000_000, "d"), (2, 5, "b"), (3, -1, "e")],
    )


def test_running_totals_span_partitions_and_reset_per_group(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaabc"), position, rng.randrange(-9, 99))
        for position in range(3000)
    ]
    expected = []
    for group in "abc":
        group_rows = [row for row in reversed(rows) if row[0] == group]
        totals = list(accumulate(amount for *_, amount in group_rows))
        expected += [
            (*row, running_total, totals[-1])
            for row, running_total in zip(group_rows, totals)
        ]

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.createDataFrame(rows, "group string, place int, amount int")
    assert_rows(
        with_running_totals(df, [desc("place")], {"amount": col("amount")}, ["group"]),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts_df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 50) END AS key", "id"
    )
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("7", 3), ("unused", 4), (None, 5)],
        "key string, n int",
    )
    expected = map(tuple, facts_df.join(lookup_df, "key", how).collect())
    assert_rows(
        salted_join(facts_df, lookup_df, "key", how, rows_per_task=100), expected
    )


def test_salting_splits_hot_keys_and_skips_unskewed_data(spark):
    facts_df = spark.range(300_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    salting_plan = SaltingPlan(facts_df, "key", rows_per_task=10_000)
    assert (
        salting_plan.deal(facts_df)
        .groupBy(salting_plan.columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 11_000
    )
    assert SaltingPlan(
        facts_df.filter("key > 0"), "key", rows_per_task=10_000
    ).columns == ["key"]


def _create_series_table(spark):
    rng = random.Random(0)
    series = {
        "single": [7],
        "long": [rng.randrange(26) for _ in range(3 * RESCALE_INTERVAL)],
        "extreme": [
            rng.choice([2**63 - 1, -(2**63), 0, 3]) for _ in range(3 * RESCALE_INTERVAL)
        ],
        "fading": [1000] + [0] * 1020,
    }
    rows = [
        (key, position * 3, value)
        for key, values in series.items()
        for position, value in enumerate(values)
    ]
    return (
        series,
        rows,
        spark.createDataFrame(
            rng.sample(rows, len(rows)), "key string, place int, value long"
        ),
    )


def test_halving_average_exactly_matches_untruncated_exponential_moving_average(spark):
    series, rows, df = _create_series_table(spark)
    averages = [
        average
        for values in series.values()
        for average in _exponential_moving_average(values)
    ]
    actual = with_halving_average(df, ["key"], "place", "value", "average").collect()
    assert sorted(map(tuple, actual)) == sorted(
        (*row, average) for row, average in zip(rows, averages)
    )


def test_halving_summaries_include_all_values_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    series, _, df = _create_series_table(session)
    summaries = compute_halving_summaries(df, ["key"], ["place"], "value").collect()
    assert len(summaries) == len(series)
    for key, steps, zero_seeded_average, average in summaries:
        assert steps == len(series[key])
        assert average == pytest.approx(
            _exponential_moving_average(series[key])[-1], rel=1e-12, abs=0
        )
        assert zero_seeded_average == pytest.approx(
            _exponential_moving_average([0, *series[key]])[-1], rel=1e-12, abs=0
        )


def test_unpivot_and_pivot_round_trip(spark):
    rows = [("k1", "1", "x"), ("k2", None, ""), ("", "3", None)]
    df = spark.createDataFrame(rows, "id string, a string, b string")
    cells_df = unpivot_to_cells(
        df, "id", "f", {"a": col("a"), "b": col("b")}
    ).withColumn("version", lit(1))
    assert_rows(
        pivot_column_family(cells_df, "f", ["a", "b"]).select("row_key", "a", "b"), rows
    )
