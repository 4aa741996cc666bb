"""Batch text encoding with a pretrained tokenizer."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from topicloom.kernels.arrays import list_lengths, list_values
from topicloom.llm.kernels.texts import (
    GOLDEN_RATIO_64,
    to_string_array,
    batch_by_bytes,
    from_bytes,
    read_uint64_prefixes,
    mix64,
    to_bytes,
)

_CALL_BYTES = 32 << 10

# The cache has 2 ** 21 slots, each holding one short segment and its token ids.
_SLOT_BITS = 21
_CACHED_BYTES = 15
_CACHED_IDS = 8

_SPACES, _STOPS = " \n", ".,"

# Sample text for detecting whether splitting into segments changes a tokenizer's output.
_PROBE_TEXT = (
    "It's 12  words.\nNew\tline,\r\n\r\n  é  b　\nΟΔΟΣ 中文 'll (x) \n of the end... "
)


def _space_endings() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a whitespace character."""
    table = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(0x3001))):
        *prefix, last_byte = space.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table


def _find_byte_positions(characters: str, data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.any([data == byte for byte in characters.encode()], axis=0)
    )


def _prefix_mask(counts: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first ``counts`` ids of each cache row."""
    return np.tri(_CACHED_IDS + 1, _CACHED_IDS, -1, bool).take(counts, axis=0)


def _cache_keys(segments: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's cache slot and key.

    A key packs the leading bytes and the size into two integers, which uniquely identify a short segment.
    """
    data, offsets = to_bytes(segments)
    padded = data.tobytes() + bytes(16)
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    head = read_uint64_prefixes(padded, starts, sizes)
    tail = read_uint64_prefixes(padded, starts + 8, sizes - 8) << np.uint64(
        8
    ) | np.minimum(sizes, 255).view(np.uint64)
    slots = mix64(head * GOLDEN_RATIO_64 + tail) >> np.uint64(64 - _SLOT_BITS)
    return slots.view(np.int64), np.stack([head, tail], axis=1)


class Encoder:
    """Produces the same ids as tokenizing whole texts, without special tokens, truncation or padding.

    Texts are split where whitespace begins and where a period or comma follows a letter. No token
    crosses these boundaries. Splitting bounds the tokenizer's memory on long texts, and most segments
    repeat, so they are served from a fixed-size cache. Cache misses are encoded in batches of similar
    byte size. Splitting is disabled for tokenizers whose output it would change.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._space_endings = _space_endings()
        self._may_split = True
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        spans_boundary = any(
            token.rstrip or set(token.content) & set(_SPACES + _STOPS)
            for token in added_tokens
        )
        probe = to_string_array(pa.array([_PROBE_TEXT]))
        unsplit_ids = self._encode(probe)
        split_ids = self._encode(self._split(probe)[0])
        self._may_split = not spans_boundary and unsplit_ids.flatten().equals(
            split_ids.flatten()
        )

        id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._cached_keys = np.zeros((1 << _SLOT_BITS, 2), np.uint64)
        self._cached_counts = np.zeros(1 << _SLOT_BITS, np.uint8)
        self._cached_ids = np.zeros((1 << _SLOT_BITS, _CACHED_IDS), id_type)

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and a flat array of all token ids."""
        segments, offsets = self._split(texts)
        slots, keys = _cache_keys(segments)
        key_matches = self._cached_keys.take(slots, axis=0) == keys
        is_hit = key_matches[:, 0] & key_matches[:, 1]
        misses = pc.dictionary_encode(segments.filter(~is_hit))
        new_ids = self._encode(misses.dictionary)
        miss_ids = new_ids.take(misses.indices)

        counts = self._cached_counts[slots].astype(np.int64)
        counts[~is_hit] = list_lengths(miss_ids)
        ids = np.empty(counts.sum(), np.uint32)
        from_cache = np.repeat(is_hit, counts)
        ids[from_cache] = self._cached_ids.take(slots[is_hit], axis=0)[
            _prefix_mask(counts[is_hit])
        ]
        ids[~from_cache] = list_values(miss_ids)
        self._remember(misses.dictionary, new_ids)
        return np.diff(np.append(0, np.cumsum(counts))[offsets]), ids

    def _remember(self, segments: pa.LargeStringArray, ids: pa.LargeListArray) -> None:
        """Cache short segments, evicting any existing entries in their slots."""
        (slots, keys), counts = _cache_keys(segments), list_lengths(ids)
        cacheable = np.flatnonzero(
            (pc.binary_length(segments).to_numpy() <= _CACHED_BYTES)
            & (counts <= _CACHED_IDS)
        )
        slots, first_per_slot = np.unique(slots[cacheable], return_index=True)
        selected = cacheable[first_per_slot]
        rows = np.zeros((len(slots), _CACHED_IDS), self._cached_ids.dtype)
        rows[_prefix_mask(counts[selected])] = list_values(ids.take(selected))
        self._cached_keys[slots], self._cached_counts[slots] = (
            keys[selected],
            counts[selected],
        )
        self._cached_ids[slots] = rows

    def _split(
        self, texts: pa.LargeStringArray
    ) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Return the segments of all texts and each text's offsets into the segment array."""
        data, offsets = to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_split:
            preceding = _find_byte_positions(_SPACES, data[2:])
            is_boundary[preceding + 2] = ~self._space_endings[
                data[preceding], data[preceding + 1]
            ]
            preceding = _find_byte_positions(_STOPS, data[1:])
            is_boundary[preceding + 1] = (data[preceding] >= ord("a")) & (
                data[preceding] <= ord("z")
            )
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        return from_bytes(data, segment_offsets), np.searchsorted(
            segment_offsets, offsets
        )

    def _encode(self, segments: pa.LargeStringArray) -> pa.LargeListArray:
        # Default to a single thread, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        chunks = []
        for _, batch in batch_by_bytes(segments, _CALL_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array(
                    [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
                )
            )
        return pa.concat_arrays(chunks)
