"""Nearest neighbours among the integer vectors that one task holds."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from topicloom.kernels.arrays import (
    positions_in_runs,
    require_equal_lengths,
    group_indices_by_value,
    to_lists,
)
from topicloom.kernels.regions import BoxRegions, squared_distances_to_box

_HIT = pa.struct({"high": pa.int64(), "low": pa.int64(), "neighbor_id": pa.int64()})
NO_HITS = pa.array([[]], pa.list_(_HIT))

LEAF_SIZE = 512

_SPLIT_SAMPLE = 512
_PROBES = 16
_PAIRS_PER_STEP = 4096
_QUERIES_PER_STEP = 512
_QUERIES_PER_WALK = 16_384


class KdTree:
    """Divides space by cuts along the axes until each leaf holds few of the given vectors.

    A node's box encloses just its vectors. If these are only a sample, ``cover_space`` widens the
    boxes to the cuts, so that they also enclose every other vector that falls into the node.
    """

    def __init__(self, vectors: np.ndarray, leaf_size: int, cover_space: bool = False):
        self._splits: dict[int, tuple[int, float, int]] = {}
        # The list grows while it is read: each split appends its two children.
        members = [np.arange(len(vectors))]
        for node, rows in enumerate(members):
            if len(rows) > leaf_size and (split := _choose_split(vectors, rows)):
                axis, cut = split
                self._splits[node] = axis, cut, len(members)
                is_below = vectors[rows, axis] <= cut
                members += [rows[is_below], rows[~is_below]]

        self._lows = np.full((len(members), vectors.shape[1]), -np.inf)
        self._highs = -self._lows
        if cover_space:
            self._bound_by_cuts()
        else:
            self._bound_by_members(vectors, members)

    def _bound_by_cuts(self) -> None:
        for node, (axis, cut, child) in self._splits.items():
            self._lows[child : child + 2] = self._lows[node]
            self._highs[child : child + 2] = self._highs[node]
            self._highs[child, axis] = self._lows[child + 1, axis] = cut

    def _bound_by_members(self, vectors: np.ndarray, members: list[np.ndarray]) -> None:
        for node in reversed(range(len(members))):
            if node in self._splits:
                child = self._splits[node][2]
                lows = self._lows[child : child + 2]
                highs = self._highs[child : child + 2]
            else:
                lows = highs = vectors.take(members[node], axis=0)
            self._lows[node], self._highs[node] = lows.min(axis=0), highs.max(axis=0)

    def homes(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the rows of ``vectors`` that fall into it."""
        require_equal_lengths(vectors.shape[1], self._lows.shape[1])
        pending = [(0, np.arange(len(vectors)))]
        while pending:
            node, rows = pending.pop()
            if node not in self._splits:
                yield node, rows
                continue
            axis, cut, child = self._splits[node]
            is_below = vectors[rows, axis] <= cut
            sides = enumerate([rows[is_below], rows[~is_below]], start=child)
            pending += [side for side in sides if len(side[1])]

    def home_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector falls into."""
        leaves = np.empty(len(vectors), np.int32)
        for leaf, rows in self.homes(vectors):
            leaves[rows] = leaf
        return leaves

    def reached(
        self, vectors: np.ndarray, reach: np.ndarray, home: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the rows from other leaves whose squared ``reach`` touches its box.

        The caller may lower ``reach`` between leaves to cut the rest of the walk short.
        """
        pending = [(0, np.arange(len(vectors)))]
        while pending:
            node, rows = pending.pop()
            near = (
                squared_distances_to_box(
                    vectors.take(rows, axis=0), self._lows[node], self._highs[node]
                )
                <= reach[rows]
            )
            rows = rows[near & (home[rows] != node)]
            if not len(rows):
                continue
            if node in self._splits:
                child = self._splits[node][2]
                pending += [(child, rows), (child + 1, rows)]
            else:
                yield node, rows

    def share_reached(self, vectors: np.ndarray) -> float:
        """For some of the tree's vectors, the mean share of other leaves within reach of the nearest other vector."""
        probes = vectors[:: len(vectors) // _PROBES + 1].astype(float)
        reach = np.array(
            [
                np.partition(np.square(vectors - probe).sum(axis=1), 1)[1]
                for probe in probes
            ]
        )
        visits = sum(
            len(rows) for _, rows in self.reached(probes, reach, self.home_of(probes))
        )
        return visits / (len(probes) * max(len(self._splits), 1))


def _choose_split(vectors: np.ndarray, rows: np.ndarray) -> tuple[int, float] | None:
    """The axis of most variance and a cut between its light and heavy values, unless all are equal.

    Most weights of a topic mixture are close to 0, so a median would only cut through noise.
    """
    for chosen in (rows[:: len(rows) // _SPLIT_SAMPLE + 1], rows):
        sample = vectors.take(chosen, axis=0)
        if (sample != sample[0]).any():
            axis = int((sample - sample[0]).var(axis=0).argmax())
            values = sample[:, axis].astype(float)
            cut = (values.min() + values.max()) / 2
            for _ in range(3):
                cut = (values[values <= cut].mean() + values[values > cut].mean()) / 2
            return axis, cut
    return None


class KdPartitioner:
    """The leaves of a k-d tree over a sample, numbered so that close leaves get close numbers.

    A vector that fills a leaf with its copies gets a number of its own, apart from those around it.
    """

    def __init__(self, sample: np.ndarray, per_cell: int):
        self._tree = KdTree(sample, per_cell, cover_space=True)
        leaves = list(self._tree.homes(sample))
        self._numbers = {leaf: 2 * place for place, (leaf, _) in enumerate(leaves)}
        self._stock = {
            leaf: sample[rows[0]] for leaf, rows in leaves if len(rows) > per_cell
        }

    def home_of(self, vectors: np.ndarray) -> np.ndarray:
        numbers = np.empty(len(vectors), np.int64)
        for leaf, rows in self._tree.homes(vectors):
            numbers[rows] = self._numbers[leaf]
            if leaf in self._stock:
                numbers[rows] += (vectors[rows] == self._stock[leaf]).all(axis=1)
        return numbers


class ExactSearch:
    """Finds the ``k`` nearest of a fixed set of vectors, ties going to the lower id.

    Vectors that come leaf by leaf, with the sizes and boxes of these ``leaves``, need no tree built over them.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        leaves: tuple[np.ndarray, BoxRegions] | None = None,
    ):
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._norms = np.einsum("ij,ij->i", vectors, vectors, dtype=float)
        if leaves is None:
            self._regions = KdTree(vectors, LEAF_SIZE)
            members = self._regions.homes(vectors)
        else:
            sizes, self._regions = leaves
            members = enumerate(np.split(np.arange(len(ids)), np.cumsum(sizes)[:-1]))
        self._members = {
            leaf: self._without_surplus_copies(rows) for leaf, rows in members
        }

    def _without_surplus_copies(self, rows: np.ndarray) -> np.ndarray:
        """Of equal vectors, only the ``k`` with the lowest ids can be chosen. The rest would crowd every shortlist."""
        k, norms = self._k, np.sort(self._norms[rows])
        if not (norms[k:] == norms[:-k]).any():
            return rows
        rows = rows[np.lexsort((self._ids[rows], *self._vectors[rows].T))]
        is_surplus = (self._vectors[rows[k:]] == self._vectors[rows[:-k]]).all(axis=1)
        return np.delete(rows, k + np.flatnonzero(is_surplus))

    def __call__(self, queries: np.ndarray, reach: np.ndarray) -> pa.ListArray:
        """Each query's neighbours, looking no further than its squared ``reach``."""
        rows, hits = zip(*self.in_parts(queries, reach))
        return pa.concat_arrays(hits).take(np.argsort(np.concatenate(rows)))

    def in_parts(
        self, queries: np.ndarray, reach: np.ndarray
    ) -> Iterator[tuple[np.ndarray, pa.ListArray]]:
        """Some rows of ``queries`` with their neighbours, until every row has had its turn.

        Queries walk the leaves a bounded number at a time, close ones together, so more of them need no more room.
        """
        home = self._regions.home_of(queries)
        for rows in np.array_split(
            np.argsort(home, kind="stable"), len(home) // _QUERIES_PER_WALK + 1
        ):
            yield rows, self._walk(queries[rows], reach[rows], home[rows])

    def _walk(
        self, queries: np.ndarray, reach: np.ndarray, home: np.ndarray
    ) -> pa.ListArray:
        """Floating-point distances only shortlist, with a margin for their error; integers decide."""
        points = queries.astype(float)
        norms = np.square(points).sum(axis=1)
        margin = _margin(points.shape[1], norms + self._norms.max())
        shortlist = _CandidatePairs(self._k, reach, margin)
        # Every query's own leaf comes first, as it usually shrinks the reach the most.
        for leaf, visitors in chain(
            group_indices_by_value(home),
            self._regions.reached(points, shortlist.reach, home),
        ):
            members = self._members[leaf]
            doubled = -2.0 * self._vectors[members].T
            for start in range(0, len(visitors), _QUERIES_PER_STEP):
                rows = visitors[start : start + _QUERIES_PER_STEP]
                squares = points[rows] @ doubled
                squares += self._norms[members]
                closer = squares.min(axis=1) + norms[rows] <= shortlist.reach[rows]
                shortlist.offer(
                    rows[closer], members, squares[closer] + norms[rows[closer], None]
                )
        return rank_pairs(
            queries, *shortlist.pairs(), self._ids, self._vectors, self._k
        )


class _CandidatePairs:
    """The pairs that may be among a query's ``k`` nearest, when distances can be off by ``margin``."""

    def __init__(self, k: int, reach: np.ndarray, margin: np.ndarray):
        self.reach = reach + margin
        self._k, self._margin = k, margin
        self._best = np.repeat(reach[:, None], k, axis=1)
        self._offers = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]

    def offer(self, rows: np.ndarray, members: np.ndarray, squares: np.ndarray) -> None:
        """Take in a rows-by-members matrix of squared distances, and lower those rows' reach."""
        merged = np.partition(
            np.hstack([self._best[rows], squares]), self._k - 1, axis=1
        )
        self._best[rows] = merged[:, : self._k]
        self.reach[rows] = merged[:, self._k - 1] + self._margin[rows]
        row, member = np.nonzero(squares <= self.reach[rows, None])
        self._offers.append((rows[row], members[member], squares[row, member]))

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The rows and members of the pairs that are still within reach."""
        rows, members, squares = map(np.concatenate, zip(*self._offers))
        kept = squares <= self.reach[rows]
        return rows[kept], members[kept]


def masked_knn(
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    allowed: np.ndarray,
    k: int,
) -> pa.ListArray:
    """For each query, the ``k`` nearest of a few vectors, among those that its row of ``allowed`` marks."""
    own, others = (
        np.square(side, dtype=float).sum(axis=1) for side in (queries, vectors)
    )
    squares = np.where(allowed, others - 2.0 * queries @ vectors.T, np.inf)
    last = min(k, len(ids)) - 1
    reach = np.partition(squares, last, axis=1)[:, last] + _margin(
        queries.shape[1], own + others.max()
    )
    return rank_pairs(
        queries, *np.nonzero(allowed & (squares <= reach[:, None])), ids, vectors, k
    )


def _margin(dimensions: int, norms: np.ndarray) -> np.ndarray:
    """More than the floating-point error of a squared distance, given the sum of both vectors' squared norms."""
    return 8 * (dimensions + 2) * np.finfo(float).eps * norms


def rank_pairs(
    queries: np.ndarray,
    rows: np.ndarray,
    members: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.ListArray:
    """For each query, the ``k`` nearest of the vectors that ``rows`` and ``members`` pair with it.

    A squared distance can pass 64 bits, so it is given exactly as ``high * 2**32 + low``.
    """
    ids, (high, low) = ids[members], np.empty((2, len(rows)), np.int64)
    for start in range(0, len(rows), _PAIRS_PER_STEP):
        step = slice(start, start + _PAIRS_PER_STEP)
        ends = queries.take(rows[step], axis=0), vectors.take(members[step], axis=0)
        squares = np.square(np.subtract(*ends, dtype=np.int64)).view(np.uint64)
        carry, low[step] = np.divmod(np.einsum("ij->i", squares & 0xFFFFFFFF), 1 << 32)
        high[step] = np.einsum("ij->i", squares >> 32) + carry
    counts = np.bincount(rows, minlength=len(queries))
    chosen = np.lexsort((ids, low, high, rows))[positions_in_runs(counts) < k]
    hits = pa.StructArray.from_arrays(
        [high[chosen], low[chosen], ids[chosen]], fields=list(_HIT)
    )
    return to_lists(np.minimum(counts, k), hits)
