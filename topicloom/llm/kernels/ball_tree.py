"""Exact maximum inner-product search over sparse integer vectors, using a ball tree (Ram and Gray, 2012).

All entries are non-negative. Centroids are rounded to integers before radii are computed, and
the only square root is rounded up, so an upper bound never underestimates the true score.
"""

import heapq
from math import isqrt
from typing import NamedTuple

import numpy as np

from topicloom.kernels.arrays import run_ids, positions_in_runs, run_starts


class SparseVectors(NamedTuple):
    """Sparse vectors concatenated into flat arrays. Each vector has at least one entry."""

    lengths: np.ndarray
    axes: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseVectors":
        lengths = self.lengths[rows]
        entry_indices = np.repeat(
            run_starts(self.lengths)[rows], lengths
        ) + positions_in_runs(lengths)
        return SparseVectors(
            lengths, self.axes[entry_indices], self.values[entry_indices]
        )

    def mean(self, width: int) -> np.ndarray:
        """Return the dense mean vector, rounded down."""
        return np.bincount(self.axes, self.values, width).astype(np.int64) // len(
            self.lengths
        )

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * dense[self.axes], run_starts(self.lengths))

    def squared_distances(self, dense: np.ndarray) -> np.ndarray:
        sparse_terms = np.add.reduceat(
            self.values * (self.values - 2 * dense[self.axes]), run_starts(self.lengths)
        )
        return sparse_terms + dense @ dense


class Query(NamedTuple):
    """A sparse query vector, scored against the indexed vectors by inner product."""

    axes: np.ndarray
    weights: np.ndarray


class TopKScores:
    """Tracks the ``k`` highest positive scores seen so far. Ties are broken by the lower label."""

    def __init__(self, k: int):
        self._k, self._best = k, []

    @property
    def needed(self) -> int:
        """The minimum score that could still enter the top ``k``."""
        return -self._best[-1][0] if len(self._best) == self._k else 1

    def offer(self, scores: np.ndarray, labels: list) -> None:
        if candidate_rows := np.flatnonzero(scores >= self.needed).tolist():
            candidates = [(-int(scores[row]), labels[row]) for row in candidate_rows]
            self._best = sorted(self._best + candidates)[: self._k]

    def ranked(self) -> list[tuple[int, object]]:
        """Return ``(score, label)`` pairs in descending order of score."""
        return [(-neg_score, label) for neg_score, label in self._best]


class _Leaf:
    """An inverted index of a few vectors, keyed by axis so that a query reads only the entries on its own axes."""

    def __init__(self, vectors: SparseVectors, labels: list):
        axis_order = np.argsort(vectors.axes, kind="stable")
        self.labels = labels
        self._rows = run_ids(vectors.lengths)[axis_order]
        self._values = vectors.values[axis_order]
        self._sizes = np.bincount(vectors.axes)
        self._starts = run_starts(self._sizes)

    def scores(self, query: Query) -> np.ndarray:
        sizes = self._sizes[query.axes]
        scores = np.zeros(len(self.labels), np.int64)
        ends = sizes.cumsum()
        entry_indices = (self._starts[query.axes] + sizes - ends).repeat(
            sizes
        ) + np.arange(ends[-1])
        np.add.at(
            scores,
            self._rows[entry_indices],
            self._values[entry_indices] * query.weights.repeat(sizes),
        )
        return scores


class BallTree:
    """A ball tree node: a bounding ball with either two child nodes or a leaf of vectors.

    Each node keeps only the axes that its vectors use, and reindexes them. Queries are projected
    onto those axes, which reduces their norm and tightens the upper bound.
    """

    def __init__(self, vectors: SparseVectors, labels: list, leaf_size: int):
        axis_mask = np.bincount(vectors.axes) > 0
        self._axes = np.flatnonzero(axis_mask)
        vectors = vectors._replace(axes=(np.cumsum(axis_mask) - 1)[vectors.axes])
        self._centre = vectors.mean(len(self._axes))
        squared_distances = vectors.squared_distances(self._centre)
        self._squared_radius = int(squared_distances.max())
        self._leaf, self._children = None, []
        if len(labels) <= leaf_size:
            self._leaf = _Leaf(vectors, labels)
        else:
            for rows in _bisect_rows(
                vectors, squared_distances.argmax(keepdims=True), len(self._axes)
            ):
                self._children.append(
                    BallTree(
                        vectors.take(rows), [labels[row] for row in rows], leaf_size
                    )
                )

    def search(self, query: Query, top_k: TopKScores) -> int:
        """Update ``top_k`` with every vector that could qualify, and return the number of vectors scored.

        Nodes are visited best-first by upper bound, until no remaining bound reaches the current top-k threshold.
        """
        frontier, n_scored = [], 0
        self._enter(query, frontier)
        while frontier and -frontier[0][0] >= top_k.needed:
            *_, node, projected_query = heapq.heappop(frontier)
            for child in node._children:
                child._enter(projected_query, frontier)
            if node._leaf:
                top_k.offer(node._leaf.scores(projected_query), node._leaf.labels)
                n_scored += len(node._leaf.labels)
        return n_scored

    def _enter(self, query: Query, frontier: list) -> None:
        """Push this node onto the heap, keyed by its upper bound: centroid score plus radius times query norm."""
        positions = self._axes.searchsorted(query.axes)
        is_shared = self._axes.take(positions, mode="clip") == query.axes
        axes = positions[is_shared]
        weights = query.weights[is_shared]
        if len(axes):
            bound = (
                int(weights @ self._centre[axes])
                + isqrt(int(weights @ weights) * self._squared_radius)
                + 1
            )
            heapq.heappush(frontier, (-bound, id(self), self, Query(axes, weights)))


def _bisect_rows(
    vectors: SparseVectors, pivot_row: np.ndarray, width: int
) -> list[np.ndarray]:
    """Split rows in half along the line from the pivot to its farthest vector, then refine using each half's mean."""
    farthest_row = vectors.squared_distances(
        vectors.take(pivot_row).mean(width)
    ).argmax(keepdims=True)
    splits = [pivot_row, farthest_row]
    for _ in range(2):
        left_mean, right_mean = (vectors.take(rows).mean(width) for rows in splits)
        splits = np.array_split(
            np.argsort(vectors.dot(left_mean - right_mean), kind="stable"), 2
        )
    return splits
