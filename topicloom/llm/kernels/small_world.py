"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over one shard of unit vectors.

Insertions and searches are batched so that every step is a single vectorized operation.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from topicloom.kernels.arrays import (
    ArrowColumn,
    list_lengths,
    list_values,
    run_starts,
    to_lists,
)

_MAX_INSERTIONS = 512
_MAX_VISITED_BYTES = 32 << 20
_MAX_GATHERED_VALUES = 1 << 20


def _best(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` nodes of each row and their scores, in descending score order."""
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(
        scores, order, axis=1
    )


@dataclass
class SmallWorld:
    """An HNSW index: vectors in random order and per-layer adjacency lists, bottom layer first, padded with -1.

    A layer holds the first ``1 / degree`` of the nodes below it, so node 0 is the entry point.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def unlinked(cls, vectors: np.ndarray, degree: int) -> "SmallWorld":
        layers = [np.full((len(vectors), 2 * degree), -1, np.int32)]
        while len(layers[-1]) >= 2 * degree:
            layers.append(np.full((len(layers[-1]) // degree, degree), -1, np.int32))
        return cls(np.ascontiguousarray(vectors, np.float32), layers)

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "SmallWorld":
        graph, size = cls.unlinked(vectors, degree), 1
        while size < len(vectors):
            next_size = min(size + 1 + min(size // 4, _MAX_INSERTIONS), len(vectors))
            graph._insert(np.arange(size, next_size), degree, beam_width)
            size = next_size
        return graph

    @classmethod
    def from_rows(
        cls, vectors: np.ndarray, degree: int, rows: ArrowColumn
    ) -> "SmallWorld":
        graph = cls.unlinked(vectors, degree)
        values = list_values(rows)
        for links, indices in zip(graph.layers, graph._places(list_lengths(rows))):
            links[:] = values[indices]
        return graph

    def to_rows(self) -> pa.ListArray:
        """Serialize the graph as one row per node, concatenating its links from all layers."""
        sizes = sum(
            (np.arange(len(self.vectors)) < len(links)) * links.shape[1]
            for links in self.layers
        )
        values = np.empty(sizes.sum(), np.int32)
        for links, indices in zip(self.layers, self._places(sizes)):
            values[indices] = links
        return to_lists(sizes, values)

    def _places(self, sizes: np.ndarray) -> Iterator[np.ndarray]:
        starts = run_starts(sizes)
        for links in self.layers:
            yield starts[: len(links), None] + np.arange(links.shape[1])
            starts += links.shape[1]

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam_width`` approximate nearest neighbours and their cosine similarities.

        Neighbours are sorted nearest first and padded with -1.
        """
        values_per_query = self.layers[0].shape[1] * queries.shape[1]
        batch_size = (
            min(
                _MAX_VISITED_BYTES // len(self.vectors),
                _MAX_GATHERED_VALUES // values_per_query,
            )
            + 1
        )
        results = []
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(np.float32)
            nodes = np.zeros((len(batch), 1), np.int64)
            for links in self.layers[:0:-1]:
                nodes, _ = self._walk(links, batch, nodes[:, 0], 1)
            results.append(self._walk(self.layers[0], batch, nodes[:, 0], beam_width))
        nodes, scores = map(np.concatenate, zip(*results))
        return nodes, scores

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        similarities = np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[
            :, :, 0
        ]
        similarities[nodes < 0] = -np.inf
        return similarities

    def _walk(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run beam search in one layer, expanding each query's best unexpanded node until none remain."""
        active = np.arange(len(queries))
        nodes = np.full((len(queries), beam_width), -1)
        scores = np.full((len(queries), beam_width), -np.inf, np.float32)
        nodes[:, 0], scores[:, :1] = entry_points, self._cosines(
            queries, entry_points[:, None]
        )
        # The last column is a sentinel for the -1 padding.
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[active, entry_points] = visited[:, -1] = True
        # Pack each node id with an "unexpanded" flag in the low bit, so sorting keeps them together.
        packed = 2 * nodes + (nodes >= 0)
        while len(active):
            best_unexpanded = (packed[active] & 1).argmax(axis=1)
            packed[active, best_unexpanded] -= 1
            neighbours = links[packed[active, best_unexpanded] >> 1].astype(np.int64)
            neighbours[visited[active[:, None], neighbours]] = -1
            visited[active[:, None], neighbours] = True
            beams, scores[active] = _best(
                np.hstack([packed[active], 2 * neighbours + (neighbours >= 0)]),
                np.hstack([scores[active], self._cosines(queries[active], neighbours)]),
                beam_width,
            )
            packed[active] = beams
            active = active[(beams & 1).any(axis=1)]
        return packed >> 1, scores

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select ``k`` neighbours per node, preferring candidates no closer to a selected neighbour than to the node.

        Pruned candidates fill the remaining slots. Otherwise, near-duplicates of a vector would link only
        to that vector and not to each other.
        """
        candidates, scores = _best(
            candidates,
            self._cosines(self.vectors[nodes], candidates),
            candidates.shape[1],
        )
        candidate_vectors = self.vectors.take(candidates, axis=0)
        is_diverse = (
            np.matmul(candidate_vectors, candidate_vectors.transpose(0, 2, 1))
            <= scores[:, None, :]
        )
        selected = candidates >= 0
        for rank in range(candidates.shape[1] - 1):
            selected[:, rank + 1 :] &= (
                is_diverse[:, rank, rank + 1 :] | ~selected[:, rank, None]
            )
        return _best(candidates, selected.astype(np.int8), k)[0]

    def _relink(
        self, links: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, k: int
    ) -> None:
        batch_size = (
            _MAX_GATHERED_VALUES // candidates.shape[1] // self.vectors.shape[1] + 1
        )
        for start in range(0, len(nodes), batch_size):
            batch = slice(start, start + batch_size)
            links[nodes[batch], :k] = self._diverse(nodes[batch], candidates[batch], k)

    def _insert(self, batch: np.ndarray, degree: int, beam_width: int) -> None:
        entry_points = np.zeros(len(batch), np.int64)
        for links in reversed(self.layers):
            new_nodes = batch[batch < len(links)]
            nodes, scores = self._walk(
                links[: batch[0]],
                self.vectors[batch],
                entry_points,
                beam_width if len(new_nodes) else 1,
            )
            entry_points = nodes[:, 0]
            if len(new_nodes):
                # Nodes in the same batch are not yet reachable in the graph, so compare them directly.
                peer_scores = self.vectors[new_nodes] @ self.vectors[new_nodes].T
                peers = np.tile(new_nodes, (len(new_nodes), 1))
                np.fill_diagonal(peer_scores, -np.inf)
                np.fill_diagonal(peers, -1)
                rows = slice(len(new_nodes))
                candidates, _ = _best(
                    np.hstack([nodes[rows], peers]),
                    np.hstack([scores[rows], peer_scores]),
                    beam_width,
                )
                self._relink(links, new_nodes, candidates, degree)
                self._link_back(links, new_nodes)

    def _link_back(self, links: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add the reverse of each new link, then prune the links of nodes that exceed the maximum degree."""
        rows, columns = np.nonzero(links[new_nodes] >= 0)
        order = np.lexsort((columns, links[new_nodes[rows], columns]))
        sources = new_nodes[rows[order]]
        targets, starts, target_rows = np.unique(
            links[sources, columns[order]], return_index=True, return_inverse=True
        )
        slots = np.arange(len(sources)) - starts[target_rows]
        max_degree = links.shape[1]
        reverse_links = np.full((len(targets), max_degree // 2), -1)
        within_limit = slots < reverse_links.shape[1]
        reverse_links[target_rows[within_limit], slots[within_limit]] = sources[
            within_limit
        ]
        reverse_links[
            (reverse_links[:, :, None] == links[targets][:, None, :]).any(axis=2)
        ] = -1
        merged = -np.sort(-np.hstack([links[targets], reverse_links]), axis=1)
        links[targets] = merged[:, :max_degree]
        needs_pruning = merged[:, max_degree] >= 0
        self._relink(
            links,
            targets[needs_pruning],
            merged[needs_pruning][:, (merged >= 0).any(axis=0)],
            max_degree,
        )
