"""Jobs that process XML user dumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tallymill.analytics.users import (
    LEADERBOARD_SIZE,
    compute_leaderboard_changes,
    detect_user_changes,
)
from tallymill.functions.numbers import parse_integer
from tallymill.jobs.together import run_concurrently
from tallymill.operators.cells import CELL_KEY, unpivot_to_cells
from tallymill.operators.ranking import top_distinct_scores
from tallymill.operators.rejects import accepted, aggregate_with_rejects
from tallymill.scratch import materialize
from tallymill.sinks.keyed import TableSpec
from tallymill.sinks.quarantine import write_with_quarantine, write_rejects
from tallymill.sources.lines import read_lines, read_numbered_lines, read_ordered_lines
from tallymill.sources.tables import TOP_CELLS_SCHEMA, USER_LINES_SCHEMA
from tallymill.sources.users import (
    PROFILE_ATTRIBUTES,
    validate_user_lines,
    get_latest_users,
    with_decoded_profile,
)

COLUMN_FAMILY = "info"
# Maps each column qualifier to the attribute it stores. Reputation is exported separately as "rep".
EXPORTED_ATTRIBUTES = {
    "views": "Views",
    "up": "UpVotes",
    "down": "DownVotes",
    "age": "Age",
}

TYPED_USERS_SCHEMA = (
    "line_id bigint, user_id bigint, reputation bigint, "
    "display_name string, location string, about_me string, created_on date"
)
USER_CELLS_LAYOUT = TableSpec(TOP_CELLS_SCHEMA, keys=CELL_KEY)
USERS_LAYOUT = TableSpec(
    "user_id bigint, reputation bigint, raw_display_name string, raw_location string",
    keys=("user_id",),
)
LEADERBOARD_LAYOUT = TableSpec(
    "rank int, user_id bigint, reputation bigint", keys=("rank",)
)


def load_users(spark: SparkSession, dump: str, output: str) -> DataFrame:
    """Load a dump into a typed table with decoded text, quarantining rejected lines alongside it."""
    validated = validate_user_lines(
        read_numbered_lines(spark, dump, USER_LINES_SCHEMA), PROFILE_ATTRIBUTES
    )
    return write_with_quarantine(
        with_decoded_profile(validated), TYPED_USERS_SCHEMA, output
    )


def top_ten_users(
    spark: SparkSession, dump: str, target: str, rejects: str, initial: str = ""
) -> DataFrame:
    """Upsert the ten highest distinct reputations in a dump, with one user each, as cells keyed by reputation.

    Top users from previous runs remain in the target; use ``refresh_leaderboard`` to drop stale entries.
    A missing target is initialized from the Parquet table ``initial``, if given.
    Returns the target, with a ``rank`` on the cells written by this run.
    """
    validated = validate_user_lines(read_lines(spark, dump, USER_LINES_SCHEMA))
    aggregated = aggregate_with_rejects(
        validated, ["reputation"], [F.max("user_id").alias("user_id")]
    )
    top_users = top_distinct_scores(
        accepted(aggregated), LEADERBOARD_SIZE, "reputation", "user_id"
    )
    cells = unpivot_to_cells(
        top_users,
        "reputation",
        COLUMN_FAMILY,
        {"id": col("user_id"), "rep": col("reputation")},
    )
    table = USER_CELLS_LAYOUT.at(spark, target, initial)
    run_concurrently(
        spark, lambda: table.upsert(cells), lambda: write_rejects(aggregated, rejects)
    )

    ranks = unpivot_to_cells(
        top_users, "reputation", COLUMN_FAMILY, {"id": col("rank"), "rep": col("rank")}
    ).toDF(*CELL_KEY, "rank")
    return table.read().join(broadcast(ranks), list(CELL_KEY), "left")


def export_user_cells(spark: SparkSession, dump: str, output: str) -> DataFrame:
    """Export each user's numeric attributes as cells keyed by user ID, sorted for bulk loading."""
    users = get_latest_users(
        read_ordered_lines(spark, dump, USER_LINES_SCHEMA),
        list(EXPORTED_ATTRIBUTES.values()),
    )
    numeric_cols = {
        qualifier: parse_integer(col(name))
        for qualifier, name in EXPORTED_ATTRIBUTES.items()
    }
    cells = unpivot_to_cells(
        users.repartitionByRange("user_id"),
        "user_id",
        COLUMN_FAMILY,
        {"rep": col("reputation"), **numeric_cols},
    )
    return USER_CELLS_LAYOUT.at(spark, output).replace(cells)


def sync_users(spark: SparkSession, dump: str, target: str) -> DataFrame:
    """Sync a keyed user table with a dump, writing only the changed users, and return the changes."""
    table = USERS_LAYOUT.at(spark, target)
    snapshot = get_latest_users(
        read_ordered_lines(spark, dump, USER_LINES_SCHEMA), ["DisplayName", "Location"]
    )
    changes = materialize(
        detect_user_changes(table.read(), snapshot.toDF(*table.columns))
    )
    table.upsert(changes, delete_where=col("change") == "removed")
    return changes.selectExpr(
        "user_id",
        "change",
        "old_reputation",
        "reputation AS new_reputation",
        "reputation - old_reputation AS gain",
    )


def refresh_leaderboard(spark: SparkSession, dump: str, target: str) -> DataFrame:
    """Overwrite the stored leaderboard with a dump's top ten users, including ties, and return the rank changes."""
    leaderboard = LEADERBOARD_LAYOUT.at(spark, target)
    rank_changes = compute_leaderboard_changes(
        get_latest_users(read_ordered_lines(spark, dump, USER_LINES_SCHEMA)),
        leaderboard.read(),
    )
    leaderboard.replace(
        rank_changes.filter("new_rank IS NOT NULL").withColumnRenamed(
            "new_rank", "rank"
        )
    )
    return rank_changes
