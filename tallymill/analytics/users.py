"""User rankings and comparisons. Every input has one row per user, as returned by ``get_latest_users``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, struct, when

from tallymill.operators.ranking import top_n, top_n_per_group
from tallymill.operators.running import with_running_totals
from tallymill.operators.skew import salted_join
from tallymill.scratch import materialize

LEADERBOARD_SIZE = 10


def compute_reputation_ranks(users: DataFrame) -> DataFrame:
    """Compute each user's rank, dense rank and the share of users with a lower reputation.

    Ranks are computed per distinct reputation and joined back with a salted join to handle skew,
    since many users on any site still have the initial reputation.
    """
    users = materialize(users.select("user_id", "reputation"))
    reputation_counts = users.groupBy("reputation").agg(count("*").alias("users"))
    measures = {"users": col("users"), "levels": lit(1)}
    ranks = with_running_totals(
        reputation_counts, [desc("reputation")], measures
    ).selectExpr(
        "reputation",
        "users_so_far - users + 1 AS rank",
        "levels_so_far AS distinct_rank",
        "(users_in_all - users_so_far) / users_in_all AS share_below",
    )
    return salted_join(users, ranks, "reputation").select("user_id", *ranks.columns)


def get_top_reputations_per_location(
    users: DataFrame, n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``n`` distinct reputations per raw ``Location``, each with its max user id and user count."""
    reputation_counts = (
        users.filter("Location != ''")
        .groupBy(col("Location").alias("location"), "reputation")
        .agg(F.max("user_id").alias("user_id"), count("*").alias("tied_users"))
    )
    top_reputations = top_n_per_group(
        reputation_counts, n, ["location"], [desc("reputation")]
    )
    return top_reputations.select(
        "location", "rank", "reputation", "user_id", "tied_users"
    )


def detect_user_changes(old_users: DataFrame, new_users: DataFrame) -> DataFrame:
    """Return users that differ in any column, with their new values, ``old_reputation`` and ``change``.

    ``change`` is ``added``, ``removed`` or ``changed``.
    """
    value_cols = [column for column in new_users.columns if column != "user_id"]
    before = old_users.select("user_id", struct(*value_cols).alias("old"))
    after = new_users.select("user_id", struct(*value_cols).alias("new"))
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return (
        before.join(after, "user_id", "full")
        .filter("old IS DISTINCT FROM new")
        .select(
            "user_id",
            change_type.alias("change"),
            col("old.reputation").alias("old_reputation"),
            "new.*",
        )
    )


def compute_leaderboard_changes(
    users: DataFrame, old_ranks: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return users who ``entered``, ``left`` or ``stayed`` in the top ``size``. Tied users get distinct ranks.

    ``old_ranks`` holds ``user_id`` and ``rank``. A single top-n pass finds both the previous members
    and the top non-members, so ``users`` is scanned once.
    """
    members = old_ranks.filter(col("rank") <= size).select(
        "user_id", col("rank").alias("old_rank")
    )
    order = [desc("reputation"), "user_id"]
    candidates = materialize(
        users.join(broadcast(members), "user_id", "left")
        .orderBy(col("old_rank").isNull(), *order)
        .limit(2 * size)
    )
    new_ranks = top_n(candidates, 2 * size, order).select(
        "user_id",
        "reputation",
        when(col("rank") <= size, col("rank")).alias("new_rank"),
    )
    status = (
        when(col("old_rank").isNull(), "entered")
        .when(col("new_rank").isNull(), "left")
        .otherwise("stayed")
    )
    return (
        members.join(new_ranks, "user_id", "full")
        .dropna(how="all", subset=["old_rank", "new_rank"])
        .select("user_id", "old_rank", "new_rank", status.alias("move"), "reputation")
    )
