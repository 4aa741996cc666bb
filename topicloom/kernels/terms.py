"""Term counting over Arrow batches."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.kernels.arrays import apply_in_slices, list_lengths, run_ids, to_lists

# The characters up to U+0020, which are trimmed from both ends of a word.
_TRIM_CHARS = "".join(map(chr, range(0x21)))
_COUNTS_SCHEMA = pa.schema({"term": pa.string(), "term_count": pa.int64()})


class TermCounter:
    """Converts space-separated texts into sparse count vectors over a vocabulary."""

    def __init__(self, vocabulary: pa.Table):
        self._terms = vocabulary["term"].combine_chunks()
        self._term_ids = vocabulary["term_id"].to_numpy()

    def known_terms(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's in-vocabulary terms, preserving order and duplicates."""
        return apply_in_slices(self._known_terms, texts, self._terms.nbytes)

    def _known_terms(self, texts: pa.Array) -> pa.ListArray:
        row_indices, vocab_indices = self._occurrences(texts)
        return to_lists(
            np.bincount(row_indices, minlength=len(texts)),
            self._terms.take(vocab_indices),
        )

    def _occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and vocabulary index of every in-vocabulary token."""
        token_lists = pc.split_pattern(texts, " ")
        tokens = pc.ascii_trim(token_lists.flatten(), _TRIM_CHARS)
        vocab_indices = pc.index_in(tokens, self._terms).fill_null(-1).to_numpy()
        in_vocab = vocab_indices >= 0
        return run_ids(list_lengths(token_lists))[in_vocab], vocab_indices[in_vocab]

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        # Each slice rehashes the vocabulary, so use the vocabulary size as the minimum slice size.
        return apply_in_slices(self._counts, texts, self._terms.nbytes)

    def _counts(self, texts: pa.Array) -> pa.StructArray:
        row_indices, vocab_indices = self._occurrences(texts)
        packed_keys, counts = np.unique(
            row_indices << 32 | self._term_ids[vocab_indices], return_counts=True
        )
        lengths = np.bincount(packed_keys >> 32, minlength=len(texts))
        return pa.StructArray.from_arrays(
            [
                to_lists(lengths, packed_keys.astype(np.int32)),
                to_lists(lengths, counts),
            ],
            ["term_ids", "term_counts"],
        )


class FrequentTerms:
    """A bounded-size Misra-Gries summary that undercounts each term by at most ``error_share`` of the total count.

    When the summary grows too large, all counts are decremented by the same amount and terms that
    reach zero are evicted. Summaries are merged by summing their counts, and their errors are additive.
    """

    def __init__(self, keep: int, error_share: float):
        self._keep, self._error_share = keep, error_share
        self.capacity = max(keep, math.ceil(1 / error_share))
        self._tables = [_COUNTS_SCHEMA.empty_table()]
        self._seen = 0
        self._taken_off = 0

    def __len__(self) -> int:
        """Return the number of stored counters, which is at most twice ``capacity``."""
        return sum(map(len, self._tables))

    def add(self, terms: pa.Array) -> None:
        self._tables.append(
            pa.table(pc.value_counts(terms).flatten(), schema=_COUNTS_SCHEMA)
        )
        self._seen += len(terms)
        if len(self) > 2 * self.capacity:
            ranked = self._ranked()
            # The decrement applies to more than ``capacity`` counters, which bounds the cumulative error.
            decrement = (
                ranked["term_count"][self.capacity].as_py()
                if len(ranked) > self.capacity
                else 0
            )
            top_terms = ranked.take(np.arange(min(len(ranked), self.capacity)))
            self._tables = [
                top_terms.set_column(
                    1, "term_count", pc.subtract(top_terms["term_count"], decrement)
                )
            ]
            self._taken_off += decrement

    def counts(self) -> pa.Table:
        """Return the terms whose true count may exceed the error bound, always including the top ``keep``."""
        ranked = self._ranked()
        counts = ranked["term_count"].to_numpy()
        num_candidates = np.count_nonzero(
            counts + self._taken_off > self._seen * self._error_share
        )
        return ranked.set_column(1, "term_count", [np.maximum(counts, 1)]).slice(
            0, max(self._keep, num_candidates)
        )

    def _ranked(self) -> pa.Table:
        totals = (
            pa.concat_tables(self._tables)
            .group_by("term", use_threads=False)
            .aggregate([("term_count", "sum")])
        )
        return totals.rename_columns(_COUNTS_SCHEMA.names).sort_by(
            [("term_count", "descending"), ("term", "ascending")]
        )
