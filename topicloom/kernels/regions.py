"""Spatial partitioning into numbered regions, with distance bounds for pruning searches."""

from collections.abc import Iterator
from typing import Protocol

import numpy as np

from topicloom.kernels.arrays import require_equal_lengths, group_indices_by_value

_FAN_OUT = 8
_PIVOT_ROUNDS = 5
_DISTANCES_PER_STEP = 1 << 22

# Larger than any squared distance between quantized vectors, but finite so it is safe to multiply by zero.
_UNBOUNDED = 1e60


class Regions(Protocol):
    """Spatial partitioning interface for nearest-neighbour search."""

    def home_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the region each vector is assigned to."""

    def reached(
        self, vectors: np.ndarray, reach: np.ndarray, assignments: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each region with the rows assigned elsewhere that may have a neighbour in it within squared radius ``reach``."""


def squared_distances_to_box(
    vectors: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the minimum squared distance from each vector to a bounding box."""
    deltas = np.subtract(
        vectors, np.minimum(np.maximum(vectors, lows), highs), dtype=float
    )
    return np.einsum("ij,ij->i", deltas, deltas)


class BoxRegions:
    """Regions defined by their vectors' bounding boxes, which may overlap and need not cover the whole space.

    Consecutive boxes are grouped under a parent box, so passing them in spatial order speeds up traversal.
    """

    def __init__(
        self, lows: np.ndarray, highs: np.ndarray, region_ids: np.ndarray | None = None
    ):
        self._lows, self._highs = lows, highs
        self._numbers = (
            np.arange(len(lows)) if region_ids is None else region_ids
        ).tolist()
        self._above = None
        group_starts = np.arange(0, len(lows), _FAN_OUT)
        if len(group_starts) > 1:
            self._above = BoxRegions(
                np.minimum.reduceat(lows, group_starts),
                np.maximum.reduceat(highs, group_starts),
            )

    def home_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of each vector's nearest box, choosing the first on ties."""
        require_equal_lengths(vectors.shape[1], self._lows.shape[1])
        assignments = np.zeros(len(vectors), np.int64)
        reach = np.full(len(vectors), np.inf)
        for box, rows, sq_dists in self._within(vectors, reach):
            assignments[rows], reach[rows] = box, np.nextafter(sq_dists, -1)
        return assignments

    def reached(
        self, vectors: np.ndarray, reach: np.ndarray, assignments: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """The caller may reduce ``reach`` in place between boxes to prune the remaining traversal."""
        for box, rows, _ in self._within(vectors, reach):
            if len(query_rows := rows[assignments[rows] != box]):
                yield box, query_rows

    def _within(
        self, vectors: np.ndarray, reach: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        parents = (
            self._above._within(vectors, reach)
            if self._above
            else [(0, np.arange(len(vectors)), None)]
        )
        for parent, rows, _ in parents:
            queries = vectors.take(rows, axis=0)
            for box in range(
                parent * _FAN_OUT, min((parent + 1) * _FAN_OUT, len(self._lows))
            ):
                sq_dists = squared_distances_to_box(
                    queries, self._lows[box], self._highs[box]
                )
                if (in_range := sq_dists <= reach[rows]).any():
                    yield self._numbers[box], rows[in_range], sq_dists[in_range]


class PivotRegions:
    """Voronoi regions around the k-means centroids (pivots) of a sample.

    Boundaries can have any orientation, so they separate dense vectors where a few axis-aligned splits cannot.
    """

    def __init__(self, sample: np.ndarray, count: int):
        self._pivots = (
            np.random.default_rng(0).choice(sample, count, replace=False).astype(float)
        )
        for _ in range(_PIVOT_ROUNDS):
            self._pivots = np.array(
                [
                    sample[rows].mean(axis=0)
                    for _, rows in group_indices_by_value(self.home_of(sample))
                ]
            )

    def home_of(self, vectors: np.ndarray) -> np.ndarray:
        require_equal_lengths(vectors.shape[1], self._pivots.shape[1])
        sq_norms = np.square(self._pivots).sum(axis=1)
        chunks = np.array_split(
            vectors, len(vectors) * len(sq_norms) // _DISTANCES_PER_STEP + 1
        )
        return np.concatenate(
            [
                (sq_norms - 2 * (chunk @ self._pivots.T)).argmin(axis=1)
                for chunk in chunks
            ]
        )

    def reached(
        self, vectors: np.ndarray, reach: np.ndarray, assignments: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Prune by distance to the bisecting hyperplane between a region's pivot and the vector's assigned pivot."""
        points = vectors.astype(float)
        reach = np.minimum(reach, _UNBOUNDED)
        sq_norms = np.square(self._pivots).sum(axis=1)
        radius = np.sqrt(reach)
        # Allow for rounding error, which can leave a vector just outside its assigned region.
        tolerance = (
            32
            * (points.shape[1] + 2)
            * np.finfo(float).eps
            * (np.square(points).sum(1) + reach + sq_norms.max())
        )
        assigned_scores = (
            sq_norms[assignments]
            - 2 * np.einsum("ij,ij->i", points, self._pivots[assignments])
            + tolerance
        )
        for region, pivot in enumerate(self._pivots):
            pivot_dists = np.linalg.norm(self._pivots - pivot, axis=1)[assignments]
            crosses_boundary = (
                sq_norms[region] - 2 * (points @ pivot) - assigned_scores
                <= 2 * pivot_dists * radius
            )
            if len(
                query_rows := np.flatnonzero(crosses_boundary & (assignments != region))
            ):
                yield region, query_rows
