"""Incrementally update the reputation leaderboard and the changes between dumps from a stream of user records."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, struct

from tallymill.analytics.users import LEADERBOARD_SIZE
from tallymill.operators.ranking import top_distinct_scores
from tallymill.sinks.keyed import TableSpec
from tallymill.sources.lines import read_ordered_lines
from tallymill.sources.streams import stream_table
from tallymill.sources.tables import USER_LINES_SCHEMA
from tallymill.sources.users import get_latest_users, parse_user_records
from tallymill.streaming.corrections import record_latest
from tallymill.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    build_batch_writer,
    run_streams_into_table,
)

TOP_REPUTATIONS = TableSpec(
    "rank int, reputation bigint, user_id bigint", keys=("rank",)
)
REPUTATIONS = TableSpec(
    "user_id bigint, dump int, line_id bigint, reputation bigint, previous bigint",
    keys=("user_id",),
)

# Attributes compared between dumps, in addition to reputation.
_COMPARED_ATTRIBUTES = ("DisplayName", "Location")
_PROFILE_TYPE = "struct<reputation: bigint, DisplayName: string, Location: string>"
OLD_USERS = TableSpec(f"user_id bigint, profile {_PROFILE_TYPE}", keys=("user_id",))
NEW_USERS = TableSpec(
    f"user_id bigint, line_id bigint, profile {_PROFILE_TYPE}, previous {_PROFILE_TYPE}",
    keys=("user_id",),
)
USER_CHANGES = TableSpec(
    "user_id bigint, change string, old_reputation bigint, new_reputation bigint",
    keys=("user_id",),
)


def track_top_reputations(
    spark: SparkSession,
    dumps: Sequence[str],
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the top ten distinct reputations as user records are upserted.

    ``dumps`` are line tables, oldest first; their rows may arrive in any order. Under ``target``,
    ``top`` holds the leaderboard and ``users`` each user's current reputation.
    """
    users_table = REPUTATIONS.at(spark, f"{target}/users")
    leaderboard_table = TOP_REPUTATIONS.at(spark, f"{target}/top")

    def process_micro_batch(records: DataFrame, commit_id: str) -> None:
        changes = record_latest(
            users_table, records, ["dump", "line_id"], "reputation", commit_id
        )
        leaders = leaderboard_table.read()
        # An unchanged user can only enter the leaderboard when a current leader's reputation changes.
        changed_leaders = changes.filter("reputation != previous").join(
            broadcast(leaders), "user_id", "left_semi"
        )
        candidates = (
            changes.unionByName(leaders, allowMissingColumns=True)
            if changed_leaders.isEmpty()
            else users_table.read()
        )
        leaderboard_table.replace(
            top_distinct_scores(candidates, LEADERBOARD_SIZE, "reputation", "user_id"),
            commit_id,
        )

    dump_streams = [
        stream_table(spark, path, USER_LINES_SCHEMA, pace) for path in dumps
    ]
    lines = reduce(
        DataFrame.union,
        [
            stream.withColumn("dump", lit(dump_index))
            for dump_index, stream in enumerate(dump_streams)
        ],
    )
    user_stream = parse_user_records(lines).select(
        "user_id", "dump", "line_id", "reputation"
    )
    return run_streams_into_table(
        spark,
        leaderboard_table,
        pace,
        build_batch_writer(user_stream, checkpoint, process_micro_batch),
    )


def track_dump_changes(
    spark: SparkSession,
    old_dump: str,
    source: str,
    target: str,
    checkpoint: str,
    complete: bool = False,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream the next dump's line table and report users added or changed since ``old_dump``.

    A change is deleted from the report if a later line reverts it. Users are reported as removed only when
    ``complete`` is set and the whole dump has been read. Under ``target``, ``changes`` holds the report, and
    ``old_users`` and ``new_users`` hold the two dumps.
    """
    if complete and pace.follow:
        raise ValueError("a dump that is still followed cannot be complete")
    old_users = OLD_USERS.at(spark, f"{target}/old_users")
    new_users = NEW_USERS.at(spark, f"{target}/new_users")
    changes_table = USER_CHANGES.at(spark, f"{target}/changes")
    profile = struct("reputation", *_COMPARED_ATTRIBUTES).alias("profile")
    if not old_users.exists():
        old_users.replace(
            get_latest_users(
                read_ordered_lines(spark, old_dump, USER_LINES_SCHEMA),
                _COMPARED_ATTRIBUTES,
            ).select("user_id", profile)
        )

    def process_micro_batch(records: DataFrame, commit_id: str) -> None:
        with old_users.matched(
            record_latest(new_users, records, ["line_id"], "profile", commit_id)
        ) as matched_users:
            changes = matched_users.selectExpr(
                "user_id",
                "CASE WHEN stored IS NULL THEN 'added' WHEN profile != stored.profile THEN 'changed' END AS change",
                "stored.profile.reputation AS old_reputation",
                "profile.reputation AS new_reputation",
            )
            with changes_table.matched(changes) as matched_changes:
                is_unchanged = col("change").isNull()
                changes_table.upsert(
                    matched_changes.filter(~is_unchanged | col("stored").isNotNull()),
                    commit_id,
                    delete_where=is_unchanged,
                )

    lines = stream_table(spark, source, USER_LINES_SCHEMA, pace)
    user_stream = parse_user_records(lines, _COMPARED_ATTRIBUTES).select(
        "user_id", "line_id", profile
    )
    run_streams_into_table(
        spark,
        changes_table,
        pace,
        build_batch_writer(user_stream, checkpoint, process_micro_batch),
    )
    if complete:
        removed_users = old_users.read().join(new_users.read(), "user_id", "left_anti")
        removal_exprs = (
            "'removed' AS change",
            "profile.reputation AS old_reputation",
            "bigint(NULL) AS new_reputation",
        )
        changes_table.upsert(removed_users.selectExpr("user_id", *removal_exprs))
    return changes_table.read()
