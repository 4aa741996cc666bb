"""Sparse blocks of the document-term matrix, laid out for computing expected topic counts."""

import io
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from topicloom.kernels.arrays import (
    chunk_by_size,
    list_lengths,
    list_values,
    run_ids,
    positions_in_runs,
    run_starts,
)

_BLOCK_ENTRIES = 1_000_000

# Number of factors gathered at a time, chosen to fit in the CPU cache.
_CACHED_FACTORS = 60_000


class SparseRows(NamedTuple):
    """The non-empty rows of a count matrix, zero-padded to a small set of widths and sorted by width.

    Rows of equal width form a dense array, so the sparse products become batched matrix products.
    """

    rows: np.ndarray
    widths: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, rows: np.ndarray, columns: np.ndarray, counts: np.ndarray
    ) -> "SparseRows":
        lengths = np.bincount(rows)
        # Rounding lengths up to three significant bits costs about 10% in padding.
        alignment = 1 << np.maximum(np.frexp(lengths)[1] - 3, 0)
        widths = -(-lengths // alignment) * alignment
        order = np.argsort(widths, kind="stable")[np.count_nonzero(widths == 0) :]
        starts = np.zeros_like(widths)
        starts[order] = run_starts(widths[order])
        entry_order = np.argsort(_downcast(rows), kind="stable")
        padded = np.zeros((2, widths.sum()), np.int64)
        padded[:, np.repeat(starts, lengths) + positions_in_runs(lengths)] = (
            columns[entry_order],
            counts[entry_order],
        )
        return cls(*map(_downcast, (order, widths[order], *padded)))

    def add_shares(
        self,
        row_factors: np.ndarray,
        column_factors: np.ndarray,
        expected_counts: np.ndarray,
        measure: bool = False,
    ) -> float:
        """Accumulate each row's expected topic counts into ``expected_counts`` in place.

        Each count is split across topics in proportion to the product of the row and column factors.
        If ``measure`` is set, returns the log-likelihood: the count-weighted sum of the log normalizers.
        """
        tiny = np.finfo(expected_counts.dtype).tiny
        log_likelihood = 0.0
        for rows, columns, counts in self._dense_parts(
            _CACHED_FACTORS // expected_counts.shape[1]
        ):
            row_batch = row_factors.take(rows, axis=0)
            column_batch = column_factors.take(columns, axis=0)
            normalizers = (column_batch @ row_batch[:, :, None])[:, :, 0] + tiny
            expected_counts[rows] += (
                row_batch * ((counts / normalizers)[:, None, :] @ column_batch)[:, 0, :]
            )
            if measure:
                log_likelihood += float((counts * np.log(normalizers)).sum())
        return log_likelihood

    def _dense_parts(
        self, target_entries: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        row = offset = 0
        widths, row_counts = np.unique(self.widths, return_counts=True)
        for width, end in zip(widths.tolist(), np.cumsum(row_counts).tolist()):
            while row < end:
                height = min(end - row, target_entries // width + 1)
                chunk = slice(offset, offset + height * width)
                yield (
                    self.rows[row : row + height],
                    self.columns[chunk].reshape(height, width),
                    self.counts[chunk].reshape(height, width),
                )
                row, offset = row + height, chunk.stop


class CountBlock(NamedTuple):
    """Term counts for a block of documents, stored in both document-major and term-major layouts.

    Local term indices refer to ``terms``, the sorted ids of the terms that occur in the block.
    """

    terms: np.ndarray
    by_document: SparseRows
    by_term: SparseRows

    @property
    def document_count(self) -> int:
        return len(self.by_document.rows)

    def divide(
        self, doc_topic_bytes: bytes | None, smoothing: float, term_factors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Run the E-step using the serialized document-topic counts and ``term_factors``.

        Returns the new document-topic and term-topic expected counts, and the log-likelihood before the update.
        """
        mixtures = self._shares(doc_topic_bytes, smoothing, term_factors)
        doc_topic_counts = np.zeros_like(mixtures)
        term_topic_counts = np.zeros_like(term_factors)
        log_likelihood = self.by_document.add_shares(
            mixtures, term_factors, doc_topic_counts, measure=True
        )
        self.by_term.add_shares(term_factors, mixtures, term_topic_counts)
        return doc_topic_counts, term_topic_counts, log_likelihood

    def log_likelihood(
        self, doc_topic_bytes: bytes, smoothing: float, term_factors: np.ndarray
    ) -> float:
        mixtures = self._shares(doc_topic_bytes, smoothing, term_factors)
        return self.by_document.add_shares(
            mixtures, term_factors, np.zeros_like(mixtures), measure=True
        )

    def _shares(
        self, doc_topic_bytes: bytes | None, smoothing: float, term_factors: np.ndarray
    ) -> np.ndarray:
        shape = self.document_count, term_factors.shape[1]
        counts = (
            np.frombuffer(doc_topic_bytes, term_factors.dtype).reshape(shape)
            if doc_topic_bytes
            else np.zeros(shape, term_factors.dtype)
        )
        smoothed_counts = counts + smoothing
        return smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        for array in (self.terms, *self.by_document, *self.by_term):
            np.save(buffer, array)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CountBlock":
        buffer = io.BytesIO(data)
        return cls(
            np.load(buffer),
            *(
                SparseRows(*(np.load(buffer) for _ in SparseRows._fields))
                for _ in range(2)
            ),
        )


def iter_count_blocks(
    term_ids: pa.Array, term_counts: pa.Array
) -> Iterator[tuple[slice, CountBlock]]:
    """Yield size-bounded slices of a batch of count vectors, each with a block of its non-empty documents."""
    lengths = list_lengths(term_ids)
    for rows in chunk_by_size(lengths, _BLOCK_ENTRIES):
        unique_term_ids, terms = np.unique(
            list_values(term_ids[rows]).astype(np.int32), return_inverse=True
        )
        documents = run_ids(lengths[rows][lengths[rows] > 0])
        counts = list_values(term_counts[rows])
        yield rows, CountBlock(
            unique_term_ids,
            SparseRows.of(documents, terms, counts),
            SparseRows.of(terms, documents, counts),
        )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
