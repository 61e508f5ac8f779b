"""Near-duplicate documents by SimHash, searched with vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance to a chosen one. By the
triangle inequality, two fingerprints at most r bits apart have distances to the vantage
point that differ by at most r, so a pair is split only if both lie near the
boundary. The far side therefore also gets the rows of the near side that lie within r bits
of the boundary, and every linked pair meets in some leaf.

The upper levels of the tree are grown from a bounded sample and cut the fingerprints
into shards, one group of rows each; every task continues the tree inside
its shard. Only distinct fingerprints are searched, and a shard returns one link per fingerprint to its local
group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components
from .simhash import fingerprints

SAMPLE_ROWS = 50_000      # fingerprints used to grow the upper tree
SHARD_ROWS = 8_000        # distinct fingerprints aimed at in one shard
LEAF_ROWS = 256           # compared directly
BLOCK_COLUMNS = 16_384    # bounds the memory of a comparison where no vantage point splits


def _split(values: np.ndarray, radius: int, seed: int):
    """(vantage, bound, near rows, far rows) of the best of a few splits, or None if none shrinks."""
    rng, best, size = np.random.default_rng(seed), None, 0.9 * len(values)
    for vantage in values[rng.integers(0, len(values), 5)]:
        apart = np.bitwise_count(values ^ vantage).astype(np.int64)
        bound = int(np.median(apart)) + 1
        near, far = np.flatnonzero(apart < bound), np.flatnonzero(apart >= bound - radius)
        if len(near) and max(len(near), len(far)) < size:
            best, size = (vantage, bound, near, far), max(len(near), len(far))
    return best


def grow_tree(sample: np.ndarray, radius: int, leaf: float) -> list[tuple[int, int, int, int]]:
    """Nodes (vantage, bound, near node, far node); a node number below zero is shard -n."""
    nodes: list = []
    shards = 0
    todo = [(sample, None, 0)]
    while todo:
        values, parent, side = todo.pop()
        cut = _split(values, radius, len(nodes)) if len(values) > leaf else None
        if cut is None:
            shards += 1
            here = -shards
        else:
            vantage, bound, near, far = cut
            here = len(nodes)
            nodes.append([int(vantage), bound, 0, 0])
            todo += [(values[near], here, 2), (values[far], here, 3)]
        if parent is not None:
            nodes[parent][side] = here
    return [tuple(n) for n in nodes]


def shards_of(nodes: list, values: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, rows) for each shard that some rows belong to or must be compared in."""
    todo = [(0 if nodes else -1, np.arange(len(values)))]
    while todo:
        node, rows = todo.pop()
        if not len(rows):
            continue
        if node < 0:
            yield -node, rows
            continue
        vantage, bound, near, far = nodes[node]
        apart = np.bitwise_count(values[rows] ^ np.uint64(vantage))
        todo += [(near, rows[apart < bound]), (far, rows[apart >= bound - radius])]


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair; parent[i] <= i leads to the smallest row of the group."""
    while len(a):
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        np.minimum.at(parent, b, a)


def local_groups(values: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the first row of the group it is linked to."""
    parent, todo = np.arange(len(values)), [np.arange(len(values))]
    while todo:
        rows = todo.pop()
        cut = _split(values[rows], radius, len(rows)) if len(rows) > LEAF_ROWS else None
        if cut:
            todo += [rows[cut[2]], rows[cut[3]]]
            continue
        for start in range(0, len(rows), LEAF_ROWS):
            part = rows[start:start + LEAF_ROWS]
            for first in range(start, len(rows), BLOCK_COLUMNS):
                rest = rows[first:first + BLOCK_COLUMNS]
                close = np.bitwise_count(values[part][:, None] ^ values[rest][None, :]) <= radius
                i, j = np.nonzero(close)
                _merge(parent, part[i], rest[j])
    _merge(parent, np.arange(len(values)), parent.copy())
    return parent


def fingerprint_links(spark: SparkSession, nodes: DataFrame, radius: int) -> DataFrame:
    """``a, b`` links that join all fingerprints within the radius, directly or through others.

    ``nodes`` has one row per distinct fingerprint: ``node bigint, f0 bigint``. The sample that grows
    the tree has at most about SAMPLE_ROWS rows; every fingerprint is searched.
    """
    total = nodes.count()
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    picked = nodes.where(F.pmod(F.xxhash64("f0"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)
    sample = picked.select("f0").toPandas()["f0"].to_numpy(np.int64).view(np.uint64)
    tree = grow_tree(np.sort(sample), radius, max(2.0, SHARD_ROWS * share))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["f0"].to_numpy(np.int64).view(np.uint64)
            for shard, rows in shards_of(tree, values, radius):
                yield frame.iloc[rows].assign(shard=shard)

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        groups = local_groups(frame["f0"].to_numpy(np.int64).view(np.uint64), radius)
        node = frame["node"].to_numpy()
        linked = groups != np.arange(len(groups))
        return pd.DataFrame({"a": node[linked], "b": node[groups[linked]]})

    placed = nodes.select("node", "f0").mapInPandas(place, "node bigint, f0 bigint, shard int")
    return placed.groupBy("shard").applyInPandas(search, "a bigint, b bigint")


def near_duplicates(spark: SparkSession, docs: DataFrame, radius: int = 2, shingle: int = 3,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, f0, component_id`` for every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked, and a component is
    everything reachable over links, named by its smallest doc_id. Texts without words
    (null, empty, blank) have fingerprint zero and link like others. Rows that repeat a
    doc_id are one document made of all their texts; a row without doc_id takes part in no
    component, and its component_id is null. An empty table gives an empty result.
    """
    prints = materialize(fingerprints(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
        ["doc_id"], shingle=shingle), spark, "fingerprints")
    nodes = materialize(prints.where("doc_id is not null").groupBy("f0").agg(
        F.min("doc_id").alias("node")), spark, "distinct-fingerprints")
    found = connected_components(spark, fingerprint_links(spark, nodes, radius))
    named = nodes.join(found, "node", "left").select(
        "f0", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "f0", "left").select(
        "doc_id", "f0", F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
        .alias("component_id"))
