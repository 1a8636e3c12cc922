"""Compare label propagation with a full recomputation in pure Python and check its shuffle volume."""

import math
import random
from collections import Counter
from itertools import combinations, count

from tallymill.graph import communities
from tallymill.operators import skew
from tallymill.scratch import materialize
from tests.comparing import assert_rows
from tests.measuring import track_shuffle_file_sizes


def _found(spark, num_nodes: int, edges: set[tuple[int, int]]):
    edges_df = materialize(spark.createDataFrame(sorted(edges), "src long, dst long"))
    return communities.detect_communities(spark.range(num_nodes).toDF("node"), edges_df)


def _reference_label_propagation(
    spark, num_nodes: int, edges: set[tuple[int, int]]
) -> dict[int, int]:
    neighbors, labels, update_counts = (
        {node: {node} for node in range(num_nodes)},
        {node: node for node in range(num_nodes)},
        [math.inf],
    )
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)

    def choose_label(node: int) -> int:
        label_weights = Counter()
        for neighbor in neighbors[node]:
            label_weights[labels[neighbor]] += math.ceil(
                1e6 / math.sqrt(len(neighbors[neighbor]))
            )
        return min(label_weights, key=lambda label: (-label_weights[label], label))

    def propose_updates() -> dict[int, int]:
        return {
            node: label
            for node in neighbors
            if (label := choose_label(node)) != labels[node]
        }

    while len(update_counts) == 1 or 0 < update_counts[-1] < update_counts[-2] / 2:
        for _ in range(3):
            labels |= (updates := propose_updates())
        update_counts.append(len(updates))
    for iteration in count():
        if not (updates := propose_updates()):
            return labels
        priorities = dict(
            spark.range(num_nodes)
            .selectExpr("id", f"xxhash64({iteration}, id)")
            .collect()
        )
        labels |= {
            node: updates[node]
            for node in updates
            if node == min(neighbors[node] & updates.keys(), key=priorities.get)
        }


def test_iterations_with_few_label_changes_avoid_full_shuffle(spark, monkeypatch):
    # The cliques converge in one iteration. The smallest label takes many more to propagate along the chain (nodes 0-15).
    clique_nodes = random.Random(0).sample(range(24, 12_024), 12_000)
    edges = {
        pair
        for start in range(0, 12_000, 6)
        for pair in combinations(clique_nodes[start : start + 6], 2)
    }
    edges |= {(node, node + step) for step in (1, 2) for node in range(16 - step)}
    edges |= {(src, dst) for src in range(16, 20) for dst in range(20, 24)}
    shuffle_sizes = track_shuffle_file_sizes(spark, monkeypatch)
    assert_rows(
        _found(spark, 12_024, edges),
        _reference_label_propagation(spark, 12_024, edges).items(),
    )
    assert 0 < sum(shuffle_sizes.values()) < 50 * (2 * len(edges) + 12_024)


def test_incremental_updates_match_full_recomputation_with_hubs_split_across_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 9)
    monkeypatch.setattr(communities, "_MOST_CORRECTIONS", 3)
    rng = random.Random(1)
    edges = {tuple(rng.sample(range(300), 2)) for _ in range(500)}
    edges |= {(node, hub) for hub in (0, 1) for node in rng.sample(range(2, 300), 80)}
    assert_rows(
        _found(spark, 300, edges),
        _reference_label_propagation(spark, 300, edges).items(),
    )


def test_empty_graph_has_no_communities(spark):
    assert_rows(_found(spark, 0, set()), [])
