"""Variational inference of topic mixtures for a batch of count vectors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from topicloom.kernels.arrays import (
    chunk_by_size,
    list_lengths,
    list_values,
    positions_in_runs,
    run_starts,
)

# A document has converged once the mean absolute change in its topic weights is at most this value.
_TOLERANCE = 1e-3
_EPSILON = 1e-100
_TILE_WIDTH = 32
_BLOCK_FACTORS = 600_000

# Coefficients of the digamma function's asymptotic series in 1/x**2, highest power first.
_DIGAMMA_SERIES = (1 / 12, -691 / 32760, 1 / 132, -1 / 240, 1 / 252, -1 / 120, 1 / 12)
_DIGAMMA_SHIFT = 6


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute the digamma function for positive inputs, accurate to about 1e-13."""
    shifted = x + _DIGAMMA_SHIFT
    scratch = 1 / (shifted * shifted)
    correction = np.zeros_like(shifted)
    for coefficient in _DIGAMMA_SERIES:
        correction += coefficient
        correction *= scratch
    correction += np.divide(0.5, shifted, out=scratch)
    for step in range(_DIGAMMA_SHIFT):
        correction += np.reciprocal(np.add(x, step, out=scratch), out=scratch)
    return np.log(shifted) - correction


def compute_term_factors(
    weights: np.ndarray, topic_totals: np.ndarray | None = None
) -> np.ndarray:
    """Compute the term factors ``exp(E[log beta])`` from a terms-by-topics matrix of pseudo-counts.

    Only the ratios within a term matter, so each term is scaled to a maximum of 1. This prevents underflow
    for terms that are rare in every topic. Pass ``topic_totals`` if the matrix holds only a subset of the terms.
    """
    weights = np.maximum(weights, _EPSILON)
    logs = digamma(weights) - digamma(
        weights.sum(axis=0)
        if topic_totals is None
        else np.maximum(topic_totals, _EPSILON)
    )
    return np.exp(logs - logs.max(axis=1, keepdims=True))


def probabilities(
    weights: np.ndarray, topic_totals: np.ndarray | None = None
) -> np.ndarray:
    """Normalize pseudo-counts into per-topic term probabilities."""
    return weights / np.maximum(
        weights.sum(axis=0) if topic_totals is None else topic_totals, _EPSILON
    )


def topic_masses(
    term_ids: pa.Array,
    term_counts: pa.Array,
    term_factors: np.ndarray,
    alpha: np.ndarray,
) -> np.ndarray:
    """Infer per-document topic weights (gamma) from :func:`compute_term_factors` output. Empty documents get zeros."""
    gamma = np.zeros((len(term_ids), len(alpha)))
    for rows, tiles in _iter_tile_blocks(term_ids, term_counts, term_factors):
        gamma[rows] = _iterate_until_converged(tiles, alpha)
    return gamma


def log_likelihoods(
    term_ids: pa.Array,
    term_counts: pa.Array,
    term_probs: np.ndarray,
    mixtures: np.ndarray,
) -> np.ndarray:
    """Compute each document's log-likelihood from its topic mixture and the term :func:`probabilities`."""
    result = np.zeros(len(term_ids))
    for rows, tiles in _iter_tile_blocks(term_ids, term_counts, term_probs):
        log_probs = np.log(tiles.slot_totals(mixtures[rows]))
        result[rows] = tiles.sum_by_document((tiles.counts * log_probs).sum(axis=1))
    return result


class _Tiles(NamedTuple):
    """Term counts and factors, with each document padded to a whole number of fixed-width tiles.

    A fixed width turns the sparse products into batched matrix products. Documents never share a
    tile, so a document's result is bitwise identical regardless of its batch.
    """

    factors: np.ndarray
    counts: np.ndarray
    per_document: np.ndarray

    def sum_by_document(self, tile_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(tile_values, run_starts(self.per_document), axis=0)

    def slot_totals(self, document_factors: np.ndarray) -> np.ndarray:
        """Return the dot product of the document factors and term factors for each slot."""
        repeated_factors = np.repeat(document_factors, self.per_document, axis=0)
        return (self.factors @ repeated_factors[:, :, None])[:, :, 0] + _EPSILON

    def shares(self, document_factors: np.ndarray) -> np.ndarray:
        """Return expected topic counts, allocating each count in proportion to document factor times term factor."""
        scales = self.counts / self.slot_totals(document_factors)
        return document_factors * self.sum_by_document(
            (scales[:, None, :] @ self.factors)[:, 0, :]
        )

    def only(self, document_mask: np.ndarray) -> "_Tiles":
        tile_mask = np.repeat(document_mask, self.per_document)
        return _Tiles(
            self.factors[tile_mask],
            self.counts[tile_mask],
            self.per_document[document_mask],
        )


def _iter_tile_blocks(
    term_ids: pa.Array, term_counts: pa.Array, term_factors: np.ndarray
) -> Iterator[tuple[np.ndarray, _Tiles]]:
    """Split count vectors into bounded-size blocks and yield each block's non-empty row indices and tiles."""
    all_lengths = list_lengths(term_ids)
    for block in chunk_by_size(
        (all_lengths + _TILE_WIDTH // 2) * term_factors.shape[1], _BLOCK_FACTORS
    ):
        rows = block.start + np.flatnonzero(all_lengths[block])
        if not len(rows):
            continue
        lengths = all_lengths[rows]
        tiles_per_document = -(-lengths // _TILE_WIDTH)
        slots = np.repeat(
            run_starts(tiles_per_document) * _TILE_WIDTH, lengths
        ) + positions_in_runs(lengths)
        terms = np.zeros((tiles_per_document.sum(), _TILE_WIDTH), np.intp)
        counts = np.zeros(terms.shape)
        terms.put(slots, list_values(term_ids[block]))
        counts.put(slots, list_values(term_counts[block]))
        yield rows, _Tiles(term_factors.take(terms, axis=0), counts, tiles_per_document)


def _iterate_until_converged(tiles: _Tiles, alpha: np.ndarray) -> np.ndarray:
    """Update each document's gamma, starting from 1, and return its value at the first converged iteration."""
    result = np.empty((len(tiles.per_document), len(alpha)))
    gamma = np.ones_like(result)
    document_indices = np.arange(len(result))
    active = np.ones(len(result), bool)
    while len(document_indices):
        previous_gamma = gamma
        gamma = alpha + tiles.shares(np.exp(digamma(gamma)))
        converged = active & ~(np.abs(gamma - previous_gamma).mean(axis=1) > _TOLERANCE)
        result[document_indices[converged]] = gamma[converged]
        active &= ~converged
        # Dropping converged documents copies the tiles, so defer it until enough have converged.
        if np.count_nonzero(active) < 0.7 * len(active):
            tiles = tiles.only(active)
            document_indices = document_indices[active]
            gamma = gamma[active]
            active = active[active]
    return result
