"""Ranks of the nearest vectors inside one block of queries and one block of candidates.

Similarities come from matrix products of unit-length vectors (cosine). The module depends on numpy and
pandas only and is pickled by value, so executors need no copy of the package.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle


ROWS_AT_ONCE = 256


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def top_of_block(queries: pd.DataFrame, targets: pd.DataFrame, n: int) -> pd.DataFrame:
    """``query, target, similarity`` of the n nearest targets of each query, itself left out.

    Targets as similar as the n-th compete by name.
    """
    found = []
    if len(queries) and len(targets):
        names = targets["target"].to_numpy()
        matrix = _matrix(targets["vector"]).T
        for start in range(0, len(queries), ROWS_AT_ONCE):
            part = queries.iloc[start:start + ROWS_AT_ONCE]
            for query, row in zip(part["query"], np.clip(_matrix(part["vector"]) @ matrix, -1.0, 1.0)):
                row[names == query] = -np.inf
                cut = np.partition(row, -n)[-n] if len(row) > n else -np.inf
                near = np.nonzero((row >= cut) & (row > -np.inf))[0]
                found += [(query, names[i], row[i]) for i in sorted(near, key=lambda i: (-row[i], names[i]))[:n]]
    return pd.DataFrame(found, columns=["query", "target", "similarity"])


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of vectors to centres, less the vectors' own squared lengths."""
    return (centres ** 2).sum(1) - 2 * vectors @ centres.T


def fit_centres(vectors: np.ndarray, k: int, seed: int, rounds: int = 8) -> np.ndarray:
    """At most k centres of the vectors by k-means; fewer if fewer vectors differ."""
    different = np.unique(vectors, axis=0)
    centres = different[np.random.default_rng(seed).permutation(len(different))[:k]]
    for _ in range(rounds if len(different) > k else 0):
        own = np.concatenate([_distances(vectors[i:i + ROWS_AT_ONCE], centres).argmin(1)
                              for i in range(0, len(vectors), ROWS_AT_ONCE)])
        order = np.argsort(own, kind="stable")
        held, starts = np.unique(own[order], return_index=True)
        sums = np.add.reduceat(vectors[order], starts, axis=0)
        centres[held] = sums / np.diff(np.append(starts, len(own)))[:, None]
    return centres


class Cells:
    """Cells around centres, which are grouped around fewer region centres.

    A vector belongs to the nearest cell of its nearest region, so it is compared with the regions and with the
    cells of one of them, not with all cells. ``region`` names each cell's region, in rising order.
    """

    def __init__(self, regions: np.ndarray, centres: np.ndarray, region: np.ndarray):
        used = np.unique(region)  # a region without cells is no place to look in
        self.regions, self.centres = regions[used], centres
        self.starts = np.searchsorted(region, used)
        self.ends = np.append(self.starts[1:], len(centres))

    def own(self, vectors: pd.Series) -> pd.Series:
        """The cell of each vector."""
        cells = np.zeros(len(vectors), np.int32)
        if len(vectors):
            matrix = _matrix(vectors)
            nearest = _distances(matrix, self.regions).argmin(1)
            for r in np.unique(nearest):
                rows = np.flatnonzero(nearest == r)
                near = _distances(matrix[rows], self.centres[self.starts[r]:self.ends[r]])
                cells[rows] = self.starts[r] + near.argmin(1)
        return pd.Series(cells)

    def regions_by_distance(self, vectors: pd.Series) -> np.ndarray:
        """Numbers of all regions, one row per vector, the nearest first."""
        return np.argsort(_distances(_matrix(vectors), self.regions), axis=1, kind="stable")

    def cells_by_distance(self, vector: np.ndarray, regions: np.ndarray) -> np.ndarray:
        """Numbers of all cells of the given regions, the nearest to the vector first."""
        cells = np.concatenate([np.arange(self.starts[r], self.ends[r]) for r in regions])
        return cells[np.argsort(_distances(vector, self.centres[cells]), kind="stable")].astype(np.int32)

    def searched(self, vectors: pd.Series, regions: int, cells: int, sizes: np.ndarray, rows: int) -> pd.Series:
        """The nearest ``cells`` cells within the nearest ``regions`` regions of each vector.

        More regions and cells are added where these hold fewer than ``rows`` rows; ``sizes`` has the rows of each cell.
        """
        held = np.add.reduceat(sizes, self.starts)
        found = []
        for start in range(0, len(vectors), ROWS_AT_ONCE):
            part = vectors.iloc[start:start + ROWS_AT_ONCE]
            order = self.regions_by_distance(part)
            few = (np.cumsum(held[order], axis=1) < rows).sum(1) + 1
            for vector, near, least in zip(_matrix(part), order, few):
                inside = self.cells_by_distance(vector, near[:max(regions, least)])
                found.append(inside[:max(cells, (np.cumsum(sizes[inside]) < rows).sum() + 1)])
        return pd.Series(found, dtype=object)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
