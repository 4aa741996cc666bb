"""Order MinHash (Marçais et al., 2019): sketches that match when texts share shingles in the same order."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from topicloom.kernels.arrays import run_ids, positions_in_runs, run_starts
from topicloom.llm.kernels.texts import GOLDEN_RATIO_64, Words, mix64, window_hashes

_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF << 32)


class WordHashes(NamedTuple):
    """Per-text word counts and a flat array of 32-bit word hashes, in text order."""

    counts: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.LargeStringArray) -> "WordHashes":
        words = Words.normalized(texts)
        return cls(words.counts, words.hashes().astype(np.int32))


def labelled_shingles(words: WordHashes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text shingle counts and a hash of each shingle with its occurrence number in the text.

    Texts shorter than ``width`` words are padded to one shingle.
    """
    padded_counts = np.maximum(words.counts, width)
    hashes = np.zeros(padded_counts.sum(), np.uint64)
    hashes[
        np.repeat(run_starts(padded_counts), words.counts)
        + positions_in_runs(words.counts)
    ] = words.hashes
    counts = padded_counts - width + 1
    shingles = window_hashes(hashes, width)[
        np.repeat(run_starts(padded_counts), counts) + positions_in_runs(counts)
    ]

    group_keys = shingles + run_ids(counts).view(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(group_keys, kind="stable")
    run_ends = np.flatnonzero(np.diff(group_keys[order])) + 1
    shingles[order] += (
        positions_in_runs(np.diff(run_ends, prepend=0, append=len(order))).view(
            np.uint64
        )
        * GOLDEN_RATIO_64
    )
    return counts, mix64(shingles)


def sketch(words: WordHashes, width: int, minima: int, tables: int) -> np.ndarray:
    """Return one hash per text and table, combining the ``minima`` lowest-ranked shingles in text order."""
    counts, shingles = labelled_shingles(words, width)
    starts = run_starts(counts)
    positions = np.arange(len(shingles), dtype=np.uint64)
    high_bits = shingles & _HIGH_32_BITS_MASK
    multipliers = mix64(
        np.arange(1, tables + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ) | np.uint64(1)
    selected = np.empty((minima, len(counts), tables), np.uint64)
    for table, multiplier in enumerate(multipliers):
        # Pack the rank into the high 32 bits and the position into the low 32, so one minimum yields both.
        rank_keys = high_bits * multiplier
        rank_keys |= positions
        for i in range(minima):
            selected[i, :, table] = min_positions = (
                np.minimum.reduceat(rank_keys, starts) & ~_HIGH_32_BITS_MASK
            )
            rank_keys[min_positions] |= _HIGH_32_BITS_MASK
    signatures = np.tile(multipliers, (len(counts), 1))
    for indices in np.sort(selected, axis=0):
        signatures = mix64(signatures * GOLDEN_RATIO_64 + shingles[indices])
    return signatures.view(np.int64)
