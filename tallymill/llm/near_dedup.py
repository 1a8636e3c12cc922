"""Near-duplicate clustering with LSH banding of min-max signatures, without enumerating all pairs in a bucket.

1. Documents with the same shingle set are collapsed into one *node*.
2. In each LSH bucket, every node is compared with one pivot. This links most of a cluster.
3. If a bucket still spans several components, its largest is the *core* and the other nodes are *non-core*. While
   many non-core nodes remain, nodes with too many exclusive shingles to match any other are pruned, and the most
   representative node becomes the next pivot. This resolves pages generated from one template in linear time.
4. The remaining non-core nodes are compared with the rest in tiles of bounded size, which emit only links that
   merge components.

Every link is verified on the full shingle sets. Any two nodes in a bucket end up compared, connected or provably
below the similarity threshold, so the components are the same as if all candidate pairs had been checked.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    monotonically_increasing_id,
    size,
)
from xxhash import xxh3_128_hexdigest

from tallymill.llm.batches import Columns, to_utf8_bytes, with_batch_columns
from tallymill.llm.corpus import broadcast_if_small, select_keyed_texts
from tallymill.llm.linking import compute_link_components
from tallymill.llm.minmax import SimilarityConfig
from tallymill.operators.skew import salted_join
from tallymill.scratch import ScratchTable, materialize_and_clean_up, materialize

TILE_SHINGLES = 250_000
# Minimum weight of a shingle set, which also bounds the number of nodes per tile.
_LEAST_WEIGHT = 250
# Pivot rounds continue while each leaves less than this fraction of the excess non-core tiles.
_LEAST_SHRINKAGE = 0.9


def find_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return one row per document: ``doc``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    A component contains all transitively linked documents. The one with the smallest id is kept and provides the
    component id. Null, empty and blank texts are never linked, and texts are hashed without truncation. Duplicate
    rows count as one document, and a document with a null id is kept only if all ids in its component are null.
    Extra columns are ignored, and empty input returns no rows. Apply the result with ``filter_kept_rows``.
    """
    return materialize_and_clean_up(
        docs.sparkSession,
        partial(
            _compute_dedup_verdicts,
            select_keyed_texts(docs),
            resemblance,
            tile_shingles,
        ),
    )


def _compute_dedup_verdicts(
    texts: DataFrame, resemblance: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    schema = "n_shingles bigint, digest string, buckets array<bigint>"
    sketched = with_batch_columns(
        texts, [col("text")], schema, partial(_compute_sketches, resemblance)
    )
    # Materializing makes the generated node ids stable. A retried task rewrites its whole partition.
    sketches = materialize(
        sketched.drop("text").withColumn("node", monotonically_increasing_id())
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.min("doc").alias("doc"),
            first("buckets").alias("buckets"),
        )
    )

    components = _compute_components(nodes, texts, resemblance, tile_shingles)
    canonical_docs = materialize(
        components.groupBy("component").agg(F.min("doc").alias("leader"))
    )
    canonical_by_digest = salted_join(components, canonical_docs, "component").select(
        "digest", "leader"
    )
    documents = sketches.select("doc", "n_shingles", "digest").distinct()
    return salted_join(documents, canonical_by_digest, "digest", "left").selectExpr(
        "doc",
        "doc.doc_id",
        "n_shingles",
        "coalesce(leader, doc).doc_id AS component_id",
        "coalesce(leader, doc) = doc AS kept",
    )


def _compute_sketches(resemblance: SimilarityConfig, texts: pa.Array) -> Columns:
    sets = [resemblance.shingles(text) for text in to_utf8_bytes(texts)]
    return (
        list(map(len, sets)),
        list(map(xxh3_128_hexdigest, sets)),
        list(map(resemblance.buckets, sets)),
    )


def _compute_components(
    nodes: DataFrame,
    texts: DataFrame,
    resemblance: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Return each ``node`` with its ``digest``, smallest ``doc`` and connected ``component``."""
    members = materialize(_get_bucket_members(nodes))
    sets = materialize(_build_shingle_sets(nodes, members, texts, resemblance))
    nodes = nodes.select("node", "digest", "doc")

    links, prev_excess_tiles = [], math.inf
    while True:
        links.append(materialize(_find_pivot_links(members, sets, resemblance)))
        components = compute_link_components(nodes, reduce(DataFrame.union, links))
        unsettled = materialize(
            _find_unresolved_members(members, components).join(
                sets.select("node", "size"), "node"
            )
        )
        tilings = ScratchTable(
            _compute_tile_counts(unsettled, tile_shingles),
            crowd=expr("coalesce(sum(stray_tiles - 1), 0)"),
        )
        if not 0 < tilings.measured["crowd"] < _LEAST_SHRINKAGE * prev_excess_tiles:
            break
        members = materialize(_prune_candidates(unsettled, sets, resemblance))
        prev_excess_tiles = tilings.measured["crowd"]

    def link_tile_pair(table: pa.Table) -> pa.Table:
        return _find_cross_component_links(table, resemblance)

    tiles = _tile_pairs(unsettled, tilings.rows, sets)
    tile_links = tiles.groupBy("core", "first_tile", "second_tile").applyInArrow(
        link_tile_pair, "src bigint, dst bigint"
    )
    tile_links_table = ScratchTable(tile_links, links=count("*"))
    if not tile_links_table.measured["links"]:
        return components
    return compute_link_components(
        nodes, reduce(DataFrame.union, links, tile_links_table.rows)
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return every non-pivot ``node`` of each multi-node ``bucket``, with the smallest node as ``pivot``."""
    entries = nodes.select(explode("buckets").alias("bucket"), "node")
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    return salted_join(
        entries, materialize(shared_buckets.drop("size")), "bucket"
    ).filter("node != pivot")


def _build_shingle_sets(
    nodes: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    resemblance: SimilarityConfig,
) -> DataFrame:
    """Return the ``size`` and ``shingles`` of each ``node`` that shares a bucket. No other sets are ever stored."""

    def compute_shingles(texts: pa.Array) -> Columns:
        sets = [
            resemblance.shingles(text).view(np.int64) for text in to_utf8_bytes(texts)
        ]
        return list(map(len, sets)), sets

    candidate_nodes = members.select(
        explode(array("node", "pivot")).alias("node")
    ).distinct()
    candidate_docs = broadcast_if_small(
        nodes.select("node", "doc").join(candidate_nodes, "node")
    )
    candidate_texts = (
        texts.join(candidate_docs, "doc")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return with_batch_columns(
        candidate_texts,
        [col("text")],
        "size bigint, shingles array<bigint>",
        compute_shingles,
    ).drop("text")


def _find_pivot_links(
    members: DataFrame, sets: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    pairs = materialize(members.select("node", "pivot").distinct())
    pairs_with_sets = salted_join(
        pairs, sets.toDF("pivot", "pivot_size", "pivot_shingles"), "pivot"
    ).join(sets, "node")
    overlap = size(array_intersect("shingles", "pivot_shingles")).cast("bigint")
    is_link = resemblance.links(overlap, col("size"), col("pivot_size"))
    return pairs_with_sets.filter(is_link).selectExpr("pivot AS src", "node AS dst")


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span components, with the bucket's largest component as ``core``.

    The same nodes collide in many bands. Keying them by core instead of bucket avoids repeated comparisons.
    """
    member_components = materialize(
        members.join(components, "node").select("bucket", "node", "component")
    )
    cores = (
        member_components.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max(struct(count, component)).component AS core"),
            expr("count(*) AS components"),
        )
        .filter("components > 1")
    )
    return (
        salted_join(member_components, materialize(cores), "bucket")
        .select("core", "node", "component")
        .distinct()
    )


def _prune_candidates(
    unsettled: DataFrame, sets: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Rebucket nodes by core, drop those that cannot be linked, and pick the most representative as pivot.

    A node's exclusive shingles (``own``) occur in no other component, so they add to the union of each of its
    pairs but never to the intersection. Together with the minimum set size and minimum exclusive count in the
    bucket, this gives an upper bound on its similarity.
    """
    node_shingles = unsettled.select("node", "component").distinct().join(sets, "node")
    node_shingles = node_shingles.select(
        "node", "component", explode("shingles").alias("shingle")
    )
    exclusive_shingles = (
        node_shingles.groupBy("shingle")
        .agg(expr("min(component) = max(component) AS is_own"))
        .filter("is_own")
    )
    exclusive_counts = (
        salted_join(node_shingles, materialize(exclusive_shingles), "shingle")
        .groupBy("node")
        .agg(count("*").alias("own"))
    )
    node_stats = materialize(
        unsettled.join(exclusive_counts, "node", "left").fillna({"own": 0})
    )

    core_stats = node_stats.groupBy("core").agg(
        F.min("size").alias("least_size"),
        F.min("own").alias("least_own"),
        expr("min(struct(own / size, node)).node AS pivot"),
    )
    max_overlap = col("size") - col("own")
    can_match = resemblance.links(
        max_overlap, col("size"), greatest("least_size", max_overlap + col("least_own"))
    )
    candidates = salted_join(node_stats, materialize(core_stats), "core").filter(
        can_match
    )
    return candidates.filter("node != pivot").selectExpr(
        "core AS bucket", "node", "pivot"
    )


def _compute_tile_counts(unsettled: DataFrame, tile_shingles: int) -> DataFrame:
    """For each core, count the tiles needed for its non-core nodes and for its core nodes."""
    weight = f"greatest(size, {_LEAST_WEIGHT})"
    return unsettled.groupBy("core").agg(
        expr(
            f"ceil(sum(if(component = core, 0, {weight})) / {tile_shingles}) AS stray_tiles"
        ),
        expr(
            f"ceil(sum(if(component = core, {weight}, 0)) / {tile_shingles}) AS core_tiles"
        ),
    )


def _tile_pairs(unsettled: DataFrame, tilings: DataFrame, sets: DataFrame) -> DataFrame:
    """Hash non-core nodes, then core nodes, into tiles per core, and replicate each node to its tile pairs.

    Two core tiles are never paired because their nodes are already connected.
    """
    tile = "if(is_stray, pmod(xxhash64(node), stray_tiles), stray_tiles + pmod(xxhash64(node), core_tiles))"
    return (
        salted_join(unsettled, tilings, "core")
        .join(sets.drop("size"), "node")
        .withColumn("is_stray", expr("component != core"))
        .withColumn("tile", expr(tile))
        .withColumn(
            "other",
            expr("explode(sequence(0, stray_tiles + if(is_stray, core_tiles, 0) - 1))"),
        )
        .filter("tile != other")
        .selectExpr(
            "core",
            "least(tile, other) AS first_tile",
            "greatest(tile, other) AS second_tile",
            "tile < other AS probes",
            "component",
            "shingles",
        )
    )


def _find_cross_component_links(
    tiles: pa.Table, resemblance: SimilarityConfig
) -> pa.Table:
    """Compare each node flagged in ``probes`` with nodes of other components, and link the components that match."""
    sizes = pc.list_value_length(tiles["shingles"]).to_numpy().astype(np.int64)
    bitsets = _build_shared_shingle_bitsets(
        pc.list_flatten(tiles["shingles"]).to_numpy(), sizes
    )
    components = tiles["component"].to_numpy().copy()
    sources, targets = [], []
    for probe in np.flatnonzero(tiles["probes"].to_numpy()):
        candidates = np.flatnonzero(components != components[probe])
        overlap = np.bitwise_count(bitsets[candidates] & bitsets[probe]).sum(
            axis=1, dtype=np.int64
        )
        matched_components = np.unique(
            components[
                candidates[resemblance.links(overlap, sizes[probe], sizes[candidates])]
            ]
        )
        sources += [components[probe]] * len(matched_components)
        targets += matched_components.tolist()
        components[np.isin(components, matched_components)] = components[probe]
    return pa.table(
        {"src": pa.array(sources, pa.int64()), "dst": pa.array(targets, pa.int64())}
    )


def _build_shared_shingle_bitsets(
    shingles: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Build one bitset per shingle set, with a bit for each shingle that occurs in more than one set."""
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[codes]
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    columns = np.cumsum(counts > 1)[codes[is_shared]]
    bitsets = np.zeros((len(sizes), columns.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (rows, columns // 64), np.uint64(1) << (columns % 64).astype(np.uint64)
    )
    return bitsets
