import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import near_dedup, queries, queries_sql
from tallymill.llm.linking import as_stars
from tallymill.llm.minmax import SimilarityConfig
from tallymill.llm.near_dedup import find_near_duplicates
from tallymill.operators import skew
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpora import VERY_LONG_TEXT, make_numbered_documents, prose


def _apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = prose(rng, 1)
    return " ".join(words)


def _reference_components(texts: list[str]) -> list[int]:
    shingle_sets = [
        set(zip(*[text.lower().split()[shift:] for shift in range(5)]))
        for text in texts
    ]
    components = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return components


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sample_dir),
        sample_dir,
        queries_sql.NEAR_DUPLICATE_GROUPS,
    )


def test_near_threshold_cluster_and_chain_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    rng = random.Random(0)
    template = prose(rng, 100)
    chain = [prose(rng, 100)]
    variants = [
        _apply_random_edits(rng, template, rng.randrange(1, 5)) for _ in range(120)
    ]
    for _ in range(15):
        chain.append(_apply_random_edits(rng, chain[-1], 2))
    threshold_words = prose(rng, 104).split()
    texts = [
        *variants,
        *[_apply_random_edits(rng, text, 2) for text in variants[:60]],
        *[template.upper()] * 120,
        *chain,
    ]
    texts += [
        " ".join(words)
        for words in (threshold_words, threshold_words[:84], threshold_words[21:])
    ]
    rng.shuffle(texts)

    result_df = find_near_duplicates(
        make_numbered_documents(spark, texts), tile_shingles=10_000
    )
    assert_rows(
        result_df.select("doc_id", "component_id"),
        enumerate(_reference_components(texts)),
    )


def test_templated_pages_are_resolved_without_tiled_comparison(spark, monkeypatch):
    rng = random.Random(1)
    excluded_template = prose(rng, 104)
    included_template = prose(rng, 104)
    pages = [
        f"{template} page{i} {prose(rng, 19)}"
        for template in (excluded_template, included_template)
        for i in range(300)
    ]
    original_tile_pairs = near_dedup._tile_pairs
    tiled_node_counts = []

    def spy_tile_pairs(unresolved_df, *args):
        tiled_node_counts.append(unresolved_df.count())
        return original_tile_pairs(unresolved_df, *args)

    monkeypatch.setattr(near_dedup, "_tile_pairs", spy_tile_pairs)
    result_df = find_near_duplicates(
        make_numbered_documents(spark, [*pages, included_template]), tile_shingles=5000
    )
    assert_rows(
        result_df.select("doc_id", "component_id"),
        [(doc_id, min(doc_id, 300)) for doc_id in range(601)],
    )
    assert tiled_node_counts == [0]


def test_permuted_chains_become_stars_rooted_at_min_node():
    nodes = np.random.default_rng(0).permutation(1000)
    chains = [
        pa.record_batch({"src": path[:-1], "dst": path[1:]})
        for path in (nodes[:400], nodes[400:])
    ]
    (stars,) = as_stars(iter(chains))
    expected = {
        (path.min(), node)
        for path in (nodes[:400], nodes[400:])
        for node in path
        if node > path.min()
    }
    assert set(zip(*stars.to_pydict().values())) == expected


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    config = SimilarityConfig()
    rng = np.random.default_rng(0)
    matches = []
    for _ in range(200):
        shingles = rng.integers(2**64, size=10, dtype=np.uint64)
        matches.append(config.signature(shingles[:8]) == config.signature(shingles[2:]))
    matches = np.concatenate(matches)
    assert matches.mean(axis=0) == pytest.approx([0.6, 0.6], abs=0.01)
    assert matches.mean(axis=1).var() < 0.95 * 0.6 * 0.4 / 2


def test_lsh_buckets_collide_at_threshold_but_rarely_for_dissimilar_pairs():
    config = SimilarityConfig()
    rng = np.random.default_rng(1)

    def count_collisions(overlap: int) -> int:
        shingle_sets = rng.integers(2**64, size=(500, 100), dtype=np.uint64)
        return sum(
            bool({*config.buckets(shingles)} & {*config.buckets(shingles[:overlap])})
            for shingles in shingle_sets
        )

    assert count_collisions(80) == 500 and count_collisions(20) <= 2


def test_signature_covers_every_shingle_of_long_text():
    config = SimilarityConfig()
    shingles = config.shingles(VERY_LONG_TEXT.encode())
    head_signature = config.signature(shingles[:30_001])
    tail_signature = config.signature(shingles[30_001:])
    full_signature = config.signature(shingles)
    assert (
        full_signature[:, 0] == np.minimum(head_signature, tail_signature)[:, 0]
    ).all() and (full_signature != head_signature).any()


def test_edge_case_rows(odd_docs):
    expected = [
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 39_996, 4, True),
        (5, 1, 5, True),
    ]
    expected += [
        (6, 1, 6, True),
        (6, 1, 6, True),
        (None, 1, 5, False),
        (None, 1, None, True),
    ]
    assert_rows(find_near_duplicates(odd_docs).drop("doc"), expected)


def test_empty_input(no_docs):
    assert_rows(find_near_duplicates(no_docs), [])
