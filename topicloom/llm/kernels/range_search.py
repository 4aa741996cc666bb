"""Cosine similarity range search over a shard's vectors, using its HNSW graph."""

from collections.abc import Iterator

import numpy as np

from topicloom.llm.kernels.small_world import SmallWorld

# Graphs use single precision. Candidates within this margin of the threshold are verified in double precision.
_MARGIN = 1e-4
_SCANNED_CELLS = 1 << 20
_AUDIT_QUERIES = 256
_QUERY_BATCH_SIZE = 2048

# A wider beam costs more than a brute-force scan of the shard.
_MAX_BEAM_WIDTH = 256


def brute_force_scan(
    queries: np.ndarray, vectors: np.ndarray, threshold: float
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each query batch's slice and a mask of the vectors that meet the similarity threshold."""
    batch_size = _SCANNED_CELLS // max(len(vectors), 1) + 1
    for start in range(0, len(queries), batch_size):
        yield slice(start, start + batch_size), queries[
            start : start + batch_size
        ] @ vectors.T >= threshold


def union_components(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the components joined by the given edges, in place. Each is labelled with its lowest node id."""
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((parent_labels := labels[labels]) != labels).any():
            labels[:] = parent_labels


class RangeSearch:
    """Searches a graph for the unit ``vectors`` whose cosine similarity to a query is at least ``threshold``."""

    def __init__(self, graph: SmallWorld, vectors: np.ndarray, threshold: float):
        self._graph = graph
        self._vectors = vectors
        self._threshold = threshold

    def links(
        self, queries: np.ndarray, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of verified matches as query indices and vector indices.

        A query whose entire beam meets the threshold may have more matches than the beam holds.
        It falls back to a brute-force scan of the shard, so the beam width never caps the results.
        """
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            nodes, similarities = self._graph.search(
                queries[start : start + _QUERY_BATCH_SIZE], beam_width
            )
            is_candidate = similarities >= self._threshold - _MARGIN
            rows, columns = np.nonzero(is_candidate & ~is_candidate[:, -1:])
            query_ids = start + rows
            vector_ids = nodes[rows, columns]
            verified = (
                np.einsum("ij,ij->i", queries[query_ids], self._vectors[vector_ids])
                >= self._threshold
            )
            yield query_ids[verified], vector_ids[verified]
            yield from self._scanned(
                queries, start + np.flatnonzero(is_candidate[:, -1])
            )

    def _scanned(
        self, queries: np.ndarray, query_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch, mask in brute_force_scan(
            queries[query_ids], self._vectors, self._threshold
        ):
            rows, vector_ids = np.nonzero(mask)
            yield query_ids[batch][rows], vector_ids

    def recall(self, queries: np.ndarray, beam_width: int) -> float:
        """Return the mean recall against a brute-force scan, ignoring queries with no true matches."""
        expected = np.concatenate(
            [
                mask.sum(axis=1)
                for _, mask in brute_force_scan(queries, self._vectors, self._threshold)
            ]
        )
        if not expected.any():
            return 1.0
        queries, expected = queries[expected > 0], expected[expected > 0]
        found = sum(
            np.bincount(query_ids, minlength=len(expected))
            for query_ids, _ in self.links(queries, beam_width)
        )
        return float(np.minimum(found / expected, 1).mean())

    def audited_beam(
        self, queries: np.ndarray, beam_width: int, min_recall: float
    ) -> tuple[int | None, float]:
        """Double the beam width until both recall audits reach ``min_recall``.

        One audit samples the real queries. Since few of those may have matches, the other rotates stored
        vectors almost as far as the threshold allows, which produces the hardest matches to find.

        Returns the beam width (``None`` if a brute-force scan is required) and the recall.
        """
        rng = np.random.default_rng(0)
        stored = rng.choice(self._vectors, _AUDIT_QUERIES)
        orthogonal = rng.normal(size=stored.shape)
        orthogonal -= stored * np.einsum("ij,ij->i", orthogonal, stored)[:, None]
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9
        )
        angle = 0.99 * np.arccos(self._threshold)
        audit_samples = np.cos(angle) * stored + np.sin(angle) * orthogonal, rng.choice(
            queries, _AUDIT_QUERIES
        )
        while (
            recall := min(self.recall(sample, beam_width) for sample in audit_samples)
        ) < min_recall:
            if beam_width >= min(len(self._vectors), _MAX_BEAM_WIDTH):
                return None, 1.0
            beam_width *= 2
        return beam_width, recall

    def groups(self, queries: np.ndarray, beam_width: int | None) -> np.ndarray:
        """Return the connected component label (lowest node id) of each vector, followed by each query."""
        labels = np.arange(len(self._vectors) + len(queries))
        edges = (
            self.links(queries, beam_width)
            if beam_width
            else self._scanned(queries, np.arange(len(queries)))
        )
        for query_ids, vector_ids in edges:
            union_components(labels, len(self._vectors) + query_ids, vector_ids)
        return labels
