"""Compare graph algorithms with pure Python reference implementations."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from tallymill.graph.communities import detect_communities
from tallymill.graph.components import connected_components
from tallymill.graph.distances import compute_hop_distances
from tallymill.graph.pagerank import pagerank
from tallymill.operators import skew
from tallymill.plans import links
from tallymill.scratch import ScratchTable, materialize
from tallymill.sinks.keyed import KeyedTable
from tests.building import add_line_ids, make_video_row, write_tables
from tests.comparing import assert_rows


def _build_edge_case_graph() -> dict[str, list[str]]:
    """Build a random core with a hub, a long alternate path, a bidirectional chain, cycles and isolated nodes."""
    rng = random.Random(3)
    core = [f"core{n}" for n in range(120)]
    graph = {
        node: [*rng.sample(core, 2), "core7", "never-crawled", ""] for node in core
    }
    graph |= {f"chain{n}": [f"chain{n + 1}"] for n in range(150)} | {
        "chain150": ["core50", "far"],
        "far": [],
    }
    graph |= {f"both{n}": [f"both{n - 1}", f"both{n + 1}"] for n in range(8)}
    graph |= {f"ring{n}": [f"ring{(n + 1) % 5}"] for n in range(5)} | {
        "loner": ["loner"],
        "": ["core3"],
    }
    graph |= {f"loop{n}": [f"loop{(n + 1) % 7}"] for n in range(7)}
    graph["core0"] += ["chain0", "both0"]
    graph["both7"].append("far")
    return graph


GRAPH = _build_edge_case_graph()
EDGES = {
    name: {target for target in targets if target and target in GRAPH}
    for name, targets in GRAPH.items()
}
SOURCES = ["core0", "core1", "core2", "chain100", "loop2"]


def _shortest_distances(edges: dict, sources: list) -> dict:
    distances = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for target in edges[node] - distances.keys():
            distances[target] = distances[node] + 1
            queue.append(target)
    return distances


@pytest.fixture
def salted(monkeypatch):
    """Lower the skew threshold so that hubs in these small graphs are treated as hot keys."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 30)


@pytest.fixture
def writes(spark, monkeypatch) -> list:
    """Record scratch table writes, dropping all cached and shuffle data before each to simulate executor loss."""
    written_tables = []
    original_init = ScratchTable.__init__
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def init_after_executor_loss(table, *args, **kwargs):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().removeRdd(rdd_id)
        original_init(table, *args, **kwargs)
        written_tables.append(table)

    monkeypatch.setattr(ScratchTable, "__init__", init_after_executor_loss)
    return written_tables


@pytest.fixture(scope="module")
def graph_dir(tmp_path_factory) -> str:
    lines = [
        make_video_row(node, views=900 if node in SOURCES else 5, links=targets)
        for node, targets in GRAPH.items()
    ]
    stale_row = make_video_row("loner", views=10**6, links=["core0"], week=-1)
    return write_tables(
        tmp_path_factory.mktemp("graph"), video_lines=add_line_ids([*lines, stale_row])
    )


@pytest.mark.usefixtures("salted")
def test_hops_match_breadth_first_search(spark, graph_dir):
    distances = _shortest_distances(EDGES, SOURCES)
    assert_rows(
        links.hops(spark, graph_dir), [(node, distances.get(node)) for node in GRAPH]
    )


@pytest.mark.usefixtures("salted")
def test_components_match_flood_fill(spark, graph_dir):
    undirected_edges = {
        node: EDGES[node] | {other for other in EDGES if node in EDGES[other]}
        for node in EDGES
    }
    components = {node: _shortest_distances(undirected_edges, [node]) for node in GRAPH}
    assert_rows(
        links.components(spark, graph_dir),
        [(node, min(members), len(members)) for node, members in components.items()],
    )


@pytest.mark.usefixtures("salted")
def test_hops_match_breadth_first_search_on_sparse_random_graphs(spark):
    rng = random.Random(5)
    edges = {node: set() for node in range(6000)}
    for start in range(0, 6000, 20):
        for _ in range(rng.randrange(12, 30)):
            a, b = rng.sample(range(start, start + 20), 2)
            edges[a].add(b)
            edges[b] |= {a} if rng.random() < 0.5 else set()
    sources = rng.sample(range(6000), 400)
    edges_df = spark.createDataFrame(
        [(src, dst) for src in edges for dst in edges[src]], "src long, dst long"
    )
    hops_df = compute_hop_distances(
        spark.createDataFrame(zip(sources), "node long"),
        spark.range(6000).toDF("node"),
        edges_df,
    )
    distances = _shortest_distances(edges, sources)
    assert_rows(hops_df, [(node, distances.get(node)) for node in edges])


@pytest.mark.usefixtures("salted")
def test_triangle_counts_match_adjacent_neighbour_pairs(spark, graph_dir):
    neighbours = {
        node: (EDGES[node] | {other for other in EDGES if node in EDGES[other]})
        - {node}
        for node in EDGES
    }
    expected = [
        (
            node,
            len(neighbours[node]),
            sum(b in neighbours[a] for a, b in combinations(neighbours[node], 2)),
        )
        for node in neighbours
    ]
    assert_rows(links.triangles(spark, graph_dir).drop("clustering"), expected)


def test_layered_graph_traversal_writes_each_distance_once(spark, monkeypatch):
    original_upsert = KeyedTable.upsert
    row_counts = []

    def upsert_and_count_rows(*args):
        changed_df = original_upsert(*args)
        row_counts.append(changed_df.count())
        return changed_df

    monkeypatch.setattr(KeyedTable, "upsert", upsert_and_count_rows)
    nodes_df = spark.range(36).toDF("node")
    edges_df = nodes_df.selectExpr(
        "node AS src",
        "explode(sequence(node DIV 3 * 3 + 3, node DIV 3 * 3 + 5)) AS dst",
    )
    hops_df = compute_hop_distances(
        nodes_df.filter("node < 3"), nodes_df, materialize(edges_df.filter("dst < 36"))
    )
    assert_rows(hops_df, [(node, node // 3) for node in range(36)])
    assert len(row_counts) > 3 and sum(row_counts) == 36


def test_long_bidirectional_chain_converges_in_few_iterations_despite_executor_loss(
    spark, writes
):
    nodes_df = spark.range(3000).toDF("node")
    edges_df = materialize(
        spark.range(2999).selectExpr("stack(2, id, id + 1, id + 1, id) AS (src, dst)")
    )
    assert_rows(
        compute_hop_distances(nodes_df.filter("node = 500"), nodes_df, edges_df),
        [(node, abs(node - 500)) for node in range(3000)],
    )
    assert len(writes) < 15
    assert_rows(
        connected_components(nodes_df, edges_df)
        .groupBy("component")
        .count()
        .select("count"),
        [(3000,)],
    )
    assert len(writes) < 60


@pytest.mark.usefixtures("writes")
def test_pagerank_matches_power_iteration_with_custom_parameters(spark):
    adjacency = {0: [1, 2], 1: [2], 2: [0, 3], 3: [], 4: []}
    transitions = {
        node: targets or list(adjacency) for node, targets in adjacency.items()
    }
    scores = dict.fromkeys(adjacency, 1 / 5)
    for _ in range(7):
        incoming = {
            dst: sum(
                scores[src] / len(targets)
                for src, targets in transitions.items()
                if dst in targets
            )
            for dst in adjacency
        }
        scores = {node: 0.4 / 5 + 0.6 * mass for node, mass in incoming.items()}
    edges_df = spark.createDataFrame(
        [(src, dst) for src, targets in adjacency.items() for dst in targets],
        "src long, dst long",
    )
    assert_rows(
        pagerank(spark.range(5).toDF("node"), edges_df, iterations=7, damping=0.6),
        scores.items(),
    )


@pytest.mark.usefixtures("salted")
def test_detects_planted_communities_despite_hub_and_noise_edges(spark, tmp_path):
    rng = random.Random(0)
    groups = {
        topic: [f"{topic}{n:02d}" for n in range(20)]
        for topic in ("art", "cars", "dogs", "food")
    }
    all_nodes = sum(groups.values(), [])
    lines = [
        make_video_row(
            node,
            category="stray" if n == 5 else topic,
            links=[*rng.sample(members, 7), "hub", rng.choice(all_nodes)],
        )
        for topic, members in groups.items()
        for n, node in enumerate(members)
    ]
    data_dir = write_tables(
        tmp_path,
        video_lines=add_line_ids(
            [*lines, make_video_row("hub"), make_video_row("loner")]
        ),
    )
    rows_by_id = {
        row.video_id: row for row in links.communities(spark, data_dir).collect()
    }

    assert rows_by_id["loner"][1:] == ("Songs", "loner", 1, "Songs", 1.0, True)
    sizes = Counter(row.community for row in rows_by_id.values())
    for topic, members in groups.items():
        size = sizes[members[0]]
        assert {rows_by_id[node][2:6] for node in members} == {
            (members[0], size, topic, 19 / size)
        }
        assert [node for node in members if not rows_by_id[node].agrees] == [members[5]]


def test_community_detection_converges_to_stable_labels(spark):
    rng = random.Random(2)
    bipartite_edges = {(a, b) for a in range(4) for b in range(4, 8)}
    edges = bipartite_edges | {tuple(rng.sample(range(8, 60), 2)) for _ in range(90)}
    edges_df = materialize(spark.createDataFrame(sorted(edges), "src long, dst long"))
    labels = dict(detect_communities(spark.range(60).toDF("node"), edges_df).collect())

    neighbourhoods = {
        node: {node, *(endpoint for edge in edges if node in edge for endpoint in edge)}
        for node in range(60)
    }
    for node, neighbours in neighbourhoods.items():
        label_weights = Counter()
        for neighbour in neighbours:
            label_weights[labels[neighbour]] += math.ceil(
                1e6 / math.sqrt(len(neighbourhoods[neighbour]))
            )
        assert labels[node] == min(
            label_weights, key=lambda label: (-label_weights[label], label)
        )
