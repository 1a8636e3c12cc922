"""Compare video suggestions with a pure Python reference implementation and check shuffle size."""

import random

from tallymill.graph import cocitation
from tallymill.operators import skew
from tallymill.plans import links
from tallymill.scratch import materialize
from tests.building import add_line_ids, make_video_row, write_tables
from tests.comparing import assert_rows
from tests.measuring import track_shuffle_file_sizes


def _write_crawl_tables(directory, graph: dict[str, set[str]]) -> str:
    return write_tables(
        directory,
        video_lines=add_line_ids(
            [
                make_video_row(video_id, links=sorted(targets))
                for video_id, targets in graph.items()
            ]
        ),
    )


def _reference_suggestions(graph: dict[str, set[str]]) -> list[tuple]:
    in_neighbors = {
        video_id: {source for source in graph if video_id in graph[source] - {source}}
        for video_id in graph
    }
    rows = []
    for video_id, sources in in_neighbors.items():
        cocitation_counts = {
            candidate: len(sources & in_neighbors[candidate])
            for candidate in graph.keys() - graph[video_id] - {video_id}
        }
        top_candidates = sorted(
            (-n / len(sources | in_neighbors[candidate]), candidate, n)
            for candidate, n in cocitation_counts.items()
            if n
        )[:5]
        rows += [
            (video_id, rank, candidate, n, -neg_jaccard)
            for rank, (neg_jaccard, candidate, n) in enumerate(top_candidates, 1)
        ]
    return rows


def test_long_adjacency_lists_are_fully_counted_without_shuffling_pairs_as_rows(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    video_ids = [f"{rng.getrandbits(44):011x}" for _ in range(1500)]
    graph = {
        video_id: set(rng.sample(video_ids, 200 if n < 20 else 0))
        for n, video_id in enumerate(video_ids)
    }
    shuffle_sizes = track_shuffle_file_sizes(spark, monkeypatch)
    assert_rows(
        materialize(links.suggestions(spark, _write_crawl_tables(tmp_path, graph))),
        _reference_suggestions(graph),
    )
    assert 0 < sum(shuffle_sizes.values()) < 4 * 20 * 200**2


def test_splitting_hub_across_tasks_preserves_suggestions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cocitation, "PAIRS_PER_TASK", 200)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 30)
    rng = random.Random(1)
    video_ids = [f"{prefix}{n}" for prefix in "aZé￮\U0001f3ac" for n in range(30)]
    graph = {
        video_id: {*rng.sample(video_ids, 3), rng.choice(["hub", "hub", "a0"])}
        for video_id in [*video_ids, "hub", ""]
    }
    assert_rows(
        links.suggestions(spark, _write_crawl_tables(tmp_path, graph)),
        _reference_suggestions(graph),
    )


def test_videos_without_links_get_no_suggestions(spark, tmp_path):
    assert_rows(
        links.suggestions(
            spark, _write_crawl_tables(tmp_path, {"a": set(), "b": {"never-crawled"}})
        ),
        [],
    )
