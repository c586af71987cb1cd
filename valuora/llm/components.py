"""Connected components of an edge table by alternating star contractions.

Each partition of edges first shrinks on its own to stars around its smallest
nodes, which settles every component whose edges lie together. Rounds over all
partitions then join what is left: each round links every node's neighbours to
the smallest of them, so long chains shorten and every component ends as a star
around its smallest node. Minima are combined before the shuffle and a hub's
edges are spread by the skew join, so no task holds a component. Rounds are
written to the shared folder: a lost executor costs at most the round at hand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuora.llm.storage import written

EDGES_AT_ONCE = 1 << 21


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, smallest node of its component) for all nodes but the smallest ones."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        joined = root.copy()
        np.minimum.at(joined, root[left], low)
        np.minimum.at(joined, root[right], low)
        while (joined[joined] != joined).any():
            joined = joined[joined]
        if (joined == root).all():
            break
        root = joined
    inner = root != np.arange(len(nodes))
    return nodes[inner], nodes[root[inner]]


def _contracted(edges: DataFrame) -> DataFrame:
    """Edges with the same components, as stars within each few million edges of a partition."""
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush() -> pa.RecordBatch:
            ends = (np.concatenate([batch.column(k).to_numpy() for batch in held]) for k in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in stars(*ends)], names=["a", "b"])

        for batch in batches:
            held.append(batch)
            if sum(part.num_rows for part in held) >= EDGES_AT_ONCE:
                yield flush()
                held.clear()
        if held:
            yield flush()

    return edges.mapInArrow(contract, "a long, b long")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with an edge; root is the component's smallest node.

    ``edges`` has columns a and b, whole numbers without nulls. Loops and
    repeated edges change nothing, and an empty table gives an empty result.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = written(_contracted(edges.where("a <> b").distinct()), "edges")
    before = _state(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").where("b <> m").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
                 .unionAll(lowest.select("a", F.col("m").alias("b"))).distinct())
        edges = written(small, "edges")
        state = _state(edges)
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _state(edges: DataFrame) -> tuple:
    """A row that changes when the set of edges does."""
    return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
