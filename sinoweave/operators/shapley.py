"""Shapley values of the features in the score of a tree ensemble.

With only some features known, a tree's expected output follows the sample's branch at splits on known
features and takes the mean of both branches elsewhere, weighted by their training samples. This expectation is a sum
over leaves, and a leaf depends only on the few features on its path: on which of them the sample
agrees with the path. The Shapley values of every such pattern are worked out once for each leaf, so that
explaining a sample takes one look-up for each leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def pattern_values(value: float, shares: list[float]) -> np.ndarray:
    """Shapley values of a leaf's k features for all 2^k patterns of agreement (bit i: feature i agrees).

    shares holds, for each feature, the share of training samples that its splits send along the path.
    """
    k = len(shares)
    weights = [1 / (k * comb(k - 1, known)) for known in range(k)]
    table = np.zeros((1 << k, k))
    for pattern in range(1 << k):
        agrees = [pattern >> i & 1 for i in range(k)]
        for i in range(k):
            by_known = np.ones(1)       # sums of products over all sets of the other features, by their size
            for j in range(k):
                if j != i:
                    by_known = np.convolve(by_known, [shares[j], agrees[j]])
            table[pattern, i] = value * (agrees[i] - shares[i]) * np.dot(weights, by_known)
    return table


class Ensemble:
    """Leaves of weighted trees, prepared for explanation. Memory grows with 2^depth for each leaf.

    A tree maps node numbers to dicts: ``value``, ``samples``, ``left``, ``right``, ``feature``, and
    ``threshold`` or ``categories`` (values that go left). The root is node 0; leaves have a ``left`` below 0.
    """

    def __init__(self, trees: list[dict[int, dict]], weights: list[float]):
        self.splits, self.leaves, self.base = [], [], 0.0
        for tree, weight in zip(trees, weights, strict=True):
            self._collect(tree, 0, weight, {})

    def _collect(self, tree: dict[int, dict], number: int, weight: float, path: dict) -> None:
        """Add the leaves under a node; path maps each feature to its (split, side) pairs and its share."""
        node = tree[number]
        if node["left"] < 0:
            value, shares = weight * node["value"], [share for _, share in path.values()]
            self.base += value * float(np.prod(shares))
            self.leaves.append((value, list(path), [sides for sides, _ in path.values()],
                                pattern_values(value, shares)))
            return
        split, feature = len(self.splits), node["feature"]
        self.splits.append(node)
        for side in ("left", "right"):
            sides, share = path.get(feature, ([], 1.0))
            step = tree[node[side]]["samples"] / node["samples"]
            self._collect(tree, node[side], weight,
                          path | {feature: ([*sides, (split, side == "left")], share * step)})

    def explain(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of the rows, and their features' contributions."""
        left = [np.isin(features[:, s["feature"]], s["categories"]) if s["categories"] is not None
                else features[:, s["feature"]] <= s["threshold"] for s in self.splits]
        scores, contributions = np.zeros(len(features)), np.zeros(features.shape)
        for value, used, paths, table in self.leaves:
            pattern = np.zeros(len(features), np.int64)
            for i, sides in enumerate(paths):
                pattern |= np.logical_and.reduce([left[s] == side for s, side in sides]).astype(np.int64) << i
            scores += np.where(pattern == (1 << len(used)) - 1, value, 0.0)
            contributions[:, used] += table[pattern]
        return scores, contributions


def explain_scores(rows: DataFrame, ensemble: Ensemble, key: str, features: str) -> DataFrame:
    """``key, score, base, contributions``; base and contributions add up to the score.

    ``features`` is an array<double> column with the values that the trees were trained on, as long in every row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch[features].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            scores, contributions = ensemble.explain(values)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_pydict({
                key: batch[key], "score": pa.array(scores), "base": pa.array(np.full(batch.num_rows, ensemble.base)),
                "contributions": pa.ListArray.from_arrays(pa.array(ends), pa.array(contributions.ravel()))})

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, features).mapInArrow(
        run, f"`{key}` {kind}, score double, base double, contributions array<double>")
