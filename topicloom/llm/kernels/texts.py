"""Utilities for converting Arrow text columns to bytes, words and hashes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.kernels.arrays import (
    ArrowColumn,
    chunk_by_size,
    positions_in_runs,
    run_starts,
)

# Text batch size that keeps the per-word arrays in the CPU cache.
CACHE_BYTES = 256 << 10

# Lookup tables marking which byte values are part of a word.
_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_NOT_ASCII_PUNCTUATION = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)

# Odd multipliers from SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def to_string_array(texts: ArrowColumn) -> pa.LargeStringArray:
    """Convert a column to a single string array, replacing nulls with empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def to_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def batch_by_bytes(
    texts: ArrowColumn, target_bytes: int
) -> Iterator[tuple[slice, pa.LargeStringArray]]:
    """Yield the row slice and texts of consecutive batches of about ``target_bytes``. Texts are never split."""
    texts = to_string_array(texts)
    return (
        (rows, texts[rows])
        for rows in chunk_by_size(pc.binary_length(texts).to_numpy(), target_bytes)
    )


def read_uint64_prefixes(
    data: bytes, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Read ``min(size, 8)`` bytes at each start as a uint64. Eight bytes must be readable from every start."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    return uint64_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values in place."""
    values ^= values >> np.uint64(32)
    values *= _MIX_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` hashes by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        current_width += step
    return hashes


class Words:
    """The words in a batch of texts, in order. By default, words are delimited by ASCII whitespace."""

    def __init__(self, texts: pa.LargeStringArray, word_byte_table: bytes = _NOT_SPACE):
        space, empty = (pa.scalar(text, pa.large_string()) for text in (" ", ""))
        data, offsets = to_bytes(pc.binary_join_element_wise(texts, empty, space))
        self._bytes = data.tobytes() + b" " * 8
        is_word_byte = np.frombuffer(self._bytes.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self._starts = boundaries[::2].copy()
        self._sizes = boundaries[1::2] - boundaries[::2]
        self.counts = np.diff(np.searchsorted(self._starts, offsets))

    @classmethod
    def normalized(cls, texts: pa.LargeStringArray) -> "Words":
        """Split texts into lowercase alphanumeric words. Each Han or kana character is a separate word."""
        texts = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
        )
        texts = pc.replace_substring_regex(
            texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
        )
        return cls(texts, _NOT_ASCII_PUNCTUATION)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of every word, computed in eight-byte blocks."""

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            salt = (remaining + (seed << 40)).view(np.uint64) * GOLDEN_RATIO_64
            return mix64(
                mix64(read_uint64_prefixes(self._bytes, starts, remaining)) + salt
            )

        hashes = hash_blocks(self._starts, self._sizes)
        long_words = np.flatnonzero(self._sizes > 8)
        extra_blocks = (self._sizes[long_words] - 1) // 8
        word_ids = np.repeat(long_words, extra_blocks)
        offsets = 8 * positions_in_runs(extra_blocks) + 8
        np.add.at(
            hashes,
            word_ids,
            hash_blocks(
                self._starts[word_ids] + offsets, self._sizes[word_ids] - offsets
            ),
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of ``width``-word windows per text and the index of each window's first word."""
        counts = np.maximum(self.counts - width + 1, 0)
        return counts, np.repeat(run_starts(self.counts), counts) + positions_in_runs(
            counts
        )

    def joined(self, keep_mask: np.ndarray) -> pa.LargeStringArray:
        """Rebuild each text from the words selected by ``keep_mask``, separated by single spaces."""
        sizes = (self._sizes + 1) * keep_mask
        ends = np.cumsum(sizes)
        source_indices = np.repeat(self._starts - ends + sizes, sizes) + np.arange(
            sizes.sum()
        )
        data = np.frombuffer(self._bytes, np.uint8)[source_indices]
        data[ends[keep_mask] - 1] = ord(" ")
        offsets = np.append(0, ends)[np.append(0, np.cumsum(self.counts))]
        return pc.ascii_rtrim(from_bytes(data, offsets), " ")
