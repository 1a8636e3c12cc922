import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit, md5, raise_error

from tallymill.sinks import keyed
from tallymill.sinks.keyed import TableSpec
from tallymill.sinks.versions import VersionedDirectory, publish, get_published_path
from tests.comparing import assert_rows

COUNTS = TableSpec("key bigint, n bigint", keys=("key",))


def _counts(spark, rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS given(key, n)"
    ).coalesce(1)


def test_failed_write_keeps_previous_version_published(spark, tmp_path):
    output_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        get_published_path(spark, output_dir)
    first_path = publish(spark, output_dir, spark.range(3).write.parquet)
    with pytest.raises(Exception, match="made-up failure"):
        publish(
            spark,
            output_dir,
            spark.range(3)
            .select(raise_error("made-up failure").cast("int"))
            .write.parquet,
        )
    assert get_published_path(spark, output_dir) == first_path

    publish(spark, output_dir, spark.range(1).write.parquet)
    assert_rows(spark.read.parquet(get_published_path(spark, output_dir)), [(0,)])
    assert first_path in VersionedDirectory(spark, output_dir).superseded()


def test_writer_removes_only_its_own_superseded_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's")
    previous_run_path = Path(
        publish(spark, str(tmp_path), lambda path: Path(path).mkdir())
    )
    versioned_dir = VersionedDirectory(spark, str(tmp_path))
    own_versions = [
        versioned_dir.add(lambda path: Path(path).mkdir(), since=0).name
        for _ in range(5)
    ]
    assert {path.name for path in tmp_path.iterdir()} == {
        "notes.txt",
        previous_run_path.name,
        *own_versions[-2:],
    }


def test_keyed_table_matches_dict_after_upserts_deletes_and_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MOST_LIVE_VERSIONS", 4)
    rng = random.Random(0)
    table = COUNTS.at(spark, str(tmp_path))
    expected = {key: key for key in range(2000)}
    table.replace(spark.range(2000).selectExpr("id AS key", "id AS n"))
    snapshot_path = get_published_path(spark, str(tmp_path))

    def apply_changes(rows):
        table.upsert(_counts(spark, rows), delete_where=col("n") < 0)
        expected.update(rows)

    for _ in range(8):
        apply_changes(
            [(key, rng.randrange(-3, 9)) for key in rng.sample(range(1995, 2005), 4)]
        )
    versioned_dir = VersionedDirectory(spark, str(tmp_path))
    assert (
        len(versioned_dir.live()) <= 4
        and versioned_dir.path_of(versioned_dir.live()[0]) == snapshot_path
    )
    assert_rows(table.read(), [row for row in expected.items() if row[1] >= 0])

    apply_changes([(key, rng.randrange(-3, 10**9)) for key in range(1000, 5000)])
    for key in range(3):
        apply_changes([(key, -1)])
    assert versioned_dir.path_of(versioned_dir.live()[0]) != snapshot_path
    assert_rows(table.read(), [row for row in expected.items() if row[1] >= 0])


def test_plain_parquet_can_seed_keyed_table_but_cannot_be_opened_as_one(
    spark, tmp_path
):
    plain_path = str(tmp_path / "plain")
    keyed_path = str(tmp_path / "keyed")
    spark.range(1).selectExpr("id AS key", "id AS n").write.parquet(plain_path)
    with pytest.raises(ValueError, match="plain Parquet table"):
        COUNTS.at(spark, plain_path)
    COUNTS.at(spark, keyed_path, initial=plain_path).upsert(_counts(spark, [(1, 1)]))
    assert_rows(
        COUNTS.at(spark, keyed_path, initial=plain_path).read(), [(0, 0), (1, 1)]
    )


def test_retried_upsert_is_skipped_and_returns_stored_rows(spark, tmp_path):
    COUNTS.at(spark, str(tmp_path)).upsert(_counts(spark, [(1, 1), (2, 2)]), "first")
    COUNTS.at(spark, str(tmp_path)).upsert(_counts(spark, [(2, 5)]), "second")
    table = COUNTS.at(spark, str(tmp_path))
    assert_rows(table.upsert(_counts(spark, [(2, 9)]), "second"), [(2, 5)])
    assert_rows(table.read(), [(1, 1), (2, 5)])


@pytest.mark.parametrize(
    ("large_bytes", "points"),
    [(1, 100), (1, 1), (2**30, 100)],
    ids=["points", "range", "all"],
)
def test_incoming_rows_match_latest_live_row(
    spark, tmp_path, monkeypatch, large_bytes, points
):
    monkeypatch.setattr(keyed, "LARGE_TABLE_BYTES", large_bytes)
    monkeypatch.setattr(keyed, "MOST_POINT_LOOKUPS", points)
    table = COUNTS.at(spark, str(tmp_path))
    incoming_df = _counts(spark, [(2, 0), (3, 0), (5, 0), (6, 0)])
    table.upsert(_counts(spark, [(key, 1) for key in range(1, 6)]))
    table.upsert(_counts(spark, [(2, 7), (3, 0)]), delete_where=col("n") == 0)
    with table.matched(incoming_df) as matched_df:
        assert_rows(
            matched_df.select("key", "stored.n"), [(2, 7), (3, None), (5, 1), (6, None)]
        )
    with table.matched(incoming_df.limit(0)) as matched_df:
        assert_rows(matched_df, [])


def test_large_table_lookup_finds_both_timestamps_in_dst_overlap(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "LARGE_TABLE_BYTES", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    df = session.range(2).selectExpr(
        "TIMESTAMP'2025-10-26 00:30:00Z' + make_dt_interval(0, id) AS key", "id AS n"
    )
    table = TableSpec("key timestamp, n bigint", keys=("key",)).at(
        session, str(tmp_path)
    )
    table.replace(df)
    with table.matched(df) as matched_df:
        assert_rows(matched_df.select("stored.n"), [(0,), (1,)])


def test_sparse_key_lookup_scans_small_fraction_of_large_table(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = TableSpec("key string, n bigint", keys=("key",)).at(session, str(tmp_path))
    special_char_key = concat(md5(col("id").cast("string")), lit("'\\é")).alias("key")
    df = session.range(0, 600_000, numPartitions=2).select(
        special_char_key, col("id").alias("n")
    )
    table.replace(df)
    with table.matched(df.filter("n % 20000 = 0")) as matched_df:
        result_df = matched_df.select("stored.n")
        assert_rows(result_df, zip(range(0, 600_000, 20_000)))
    leaves = result_df._jdf.queryExecution().executedPlan().collectLeaves()
    (scan,) = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    assert scan.metrics().apply("numOutputRows").value() <= 30_000
