"""Community detection by label propagation (Raghavan, Albert and Kumara, 2007), run to convergence."""

import math
from contextlib import ExitStack
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallymill.operators.reuse import cached
from tallymill.operators.skew import SaltingPlan
from tallymill.scratch import ScratchTable, materialize
from tallymill.session import pin_shuffle_partitions

_VOTES_PER_HALVING = 3
# Recount all votes when the fraction changed in one iteration or the number of accumulated deltas exceeds its limit.
_RECOUNT_SHARE = 0.25
_MOST_CORRECTIONS = 24


def detect_communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``nodes`` with a ``community`` ID shared by densely connected nodes.

    Every node starts in its own community and repeatedly adopts the label with the highest vote
    weight among its neighbours. Vote weight decreases with the voter's degree, so hubs do not merge
    everything into one community. A node also votes for its own label, and ties go to the smaller
    label. The result is a fixed point: another iteration would not change any label.
    """
    ballots = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (node, neighbour)"
    ).union(nodes.select("node", "node"))
    salting = SaltingPlan(ballots, "node")
    partitioned_edges = (
        salting.deal(ballots)
        .repartition(*salting.columns)
        .distinct()
        .sortWithinPartitions(*salting.columns)
    )
    with pin_shuffle_partitions(nodes.sparkSession), cached(
        partitioned_edges
    ) as ballots, ExitStack() as caches:
        votes = _LabelVotes(ballots, salting, caches)
        _propagate_synchronously(votes)
        _propagate_until_converged(votes)
        labels = materialize(votes.labels().select("node", "community"))
    return nodes.join(labels, "node")


class _LabelVotes:
    """Tracks the total vote ``weight`` per node and label. For a node's current label, ``own`` holds its degree.

    Totals are cached and partitioned by node. A node that changes label sends deltas to its neighbours, so each
    iteration shuffles only the changed votes. Every cached DataFrame derives from a materialized table, from which
    lost partitions are recomputed.
    """

    def __init__(self, ballots: DataFrame, salting: SaltingPlan, caches: ExitStack):
        self._ballots = ballots
        self._salting = salting
        self._caches = caches
        self._partitions = int(
            ballots.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._ballot_count = ballots.count()
        self._counts: list[DataFrame] = []
        self._count(
            ballots.groupBy("node")
            .count()
            .selectExpr("node", "node AS community", "count AS degree")
        )

    def labels(self) -> DataFrame:
        """Return each ``node`` with its current ``community`` and its ``degree``."""
        self_votes = self._summed(self._received().filter("own != 0"))
        return self_votes.filter("own > 0").selectExpr(
            "node", "community", "own AS degree"
        )

    def cast_by(self, voters: DataFrame) -> DataFrame:
        """Expand each row of ``voters`` to one row per ``neighbour`` of its ``node``, including the node itself."""
        return self._salting.join(self._ballots.hint("merge"), voters)

    def vote(self) -> ScratchTable:
        """Return proposed label updates: the nodes whose best ``community`` differs from their ``present`` one."""
        label_weights = self._summed(self._received()).filter("weight > 0")
        best_per_salt = label_weights.groupBy(*self._salting.columns).agg(
            expr("min(struct(-weight, community, own)) AS best"),
            expr("max(if(own > 0, community, NULL)) AS present"),
            expr("max(own) AS degree"),
        )
        updates = (
            best_per_salt.filter((col("best.own") == 0) | self._salting.is_hot)
            .groupBy("node")
            .agg(
                expr("min(best) AS best"),
                expr("max(present) AS present"),
                expr("max(degree) AS degree"),
            )
            .filter("best.own = 0")
            .select("node", "degree", "present", "best.community")
        )
        return ScratchTable(updates, nodes=F.count("*"), ballots=F.sum("degree"))

    def move(self, updates: DataFrame, max_changed_votes: int) -> None:
        """Apply label ``updates`` proposed by ``vote``, which affect at most ``max_changed_votes`` votes."""
        voters = updates.selectExpr(
            "node",
            "stack(2, present, -degree, community, degree) AS (community, degree)",
        )
        if (
            max_changed_votes > _RECOUNT_SHARE * self._ballot_count
            or len(self._counts) > _MOST_CORRECTIONS
        ):
            labels = (
                self.labels()
                .union(voters)
                .groupBy("node", "community")
                .agg(F.sum("degree").alias("degree"))
            )
            voters = materialize(labels.filter("degree > 0"))
            self._caches.close()
            self._counts.clear()
        self._count(voters)

    def _count(self, voters: DataFrame) -> None:
        """Add the votes of each ``node`` for a ``community``, or retract them if ``degree`` is negative."""
        # Integer weights make sums independent of order, which keeps tie-breaking deterministic.
        votes = self.cast_by(voters).selectExpr(
            "neighbour AS node",
            "community",
            "if(degree < 0, -1, 1) * ceil(1e6 / sqrt(abs(degree))) AS weight",
            "if(node = neighbour, degree, 0) AS own",
        )
        hot_key_votes = _sums(votes.filter(self._salting.is_hot), "node", "community")
        salted_votes = self._salting.deal(
            votes.filter(~self._salting.is_hot).union(hot_key_votes), by=["community"]
        )
        vote_totals = self._summed(
            salted_votes.repartition(self._partitions, *self._salting.columns)
        )
        self._counts.append(self._caches.enter_context(cached(vote_totals)))

    def _received(self) -> DataFrame:
        """Union the last full count with its deltas. They are co-partitioned, so summing them needs no shuffle."""
        return reduce(DataFrame.union, self._counts)

    def _summed(self, votes: DataFrame) -> DataFrame:
        return _sums(votes, *self._salting.columns, "community")


def _sums(votes: DataFrame, *keys: str) -> DataFrame:
    return votes.groupBy(*keys).agg(
        F.sum("weight").alias("weight"), F.sum("own").alias("own")
    )


def _propagate_synchronously(votes: _LabelVotes) -> None:
    """Update all labels simultaneously while each round of iterations more than halves the number of updates."""
    previous_num_updates = math.inf
    while True:
        for _ in range(_VOTES_PER_HALVING):
            updates = votes.vote()
            if not (num_updates := updates.measured["nodes"]):
                return
            votes.move(updates.rows, updates.measured["ballots"])
        if num_updates >= previous_num_updates / 2:
            return
        previous_num_updates = num_updates


def _propagate_until_converged(votes: _LabelVotes) -> None:
    """Propagate labels until none change.

    Neighbours that update simultaneously can oscillate forever, so a node is deferred while a neighbour with a lower
    hash has a pending update. Every update then increases the intra-community edge weight, which ensures convergence.
    """
    for iteration in count():
        updates = votes.vote()
        if not updates.measured["nodes"]:
            return
        neighbours = votes.cast_by(updates.rows.select("node"))
        deferred_nodes = neighbours.filter(
            f"xxhash64({iteration}, node) < xxhash64({iteration}, neighbour)"
        ).selectExpr("neighbour AS node")
        votes.move(
            materialize(
                updates.rows.join(deferred_nodes.distinct(), "node", "left_anti")
            ),
            updates.measured["ballots"],
        )
