"""Connected components of a graph of confirmed links."""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.graph.components import connected_components
from tallymill.scratch import materialize

_LINKS_PER_TASK = 1_000_000
# Matches _LINKS_PER_TASK at Spark's default Arrow batch size of 10,000 rows.
_BATCHES_PER_STEP = 100


def compute_link_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Run ``connected_components`` on materialized edges, first reducing each partition to star graphs.

    The stars preserve connectivity but shorten paths, which avoids most of the distributed iterations.
    """
    num_partitions = max(math.ceil(edges.count() / _LINKS_PER_TASK), 1)
    star_edges = (
        edges.select("src", "dst")
        .coalesce(num_partitions)
        .mapInArrow(as_stars, "src bigint, dst bigint")
    )
    return materialize(connected_components(nodes, materialize(star_edges)))


def as_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each bounded chunk of batches, link every node to the smallest node in its component."""
    while chunk := list(islice(batches, _BATCHES_PER_STEP)):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            [edges["src"].to_numpy(), edges["dst"].to_numpy()], return_inverse=True
        )
        roots = np.arange(len(nodes))
        endpoints = endpoints.reshape(2, -1)
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        is_leaf = nodes[roots] != nodes
        yield pa.record_batch({"src": nodes[roots][is_leaf], "dst": nodes[is_leaf]})
