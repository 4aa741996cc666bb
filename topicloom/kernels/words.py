"""Word segmentation for a batch of texts without word delimiters.

The texts in a batch are concatenated into one array of code points, with a space after each, so
every step is a vectorized operation instead of a loop over characters.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from topicloom.kernels.arrays import (
    chunk_by_size,
    apply_in_slices,
    run_starts,
    to_lists,
)

# First and last code points of the Han blocks, and a regex matching one Han character.
HAN_RANGES = ((0x3400, 0x9FFF), (0x20000, 0x3FFFF))
HAN = (
    "["
    + "".join(rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in HAN_RANGES)
    + "]"
)

_SPACE = ord(" ")
_CODE_POINT_BITS = 21
_CHUNK_CHARS = 250_000

# The Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordTrie:
    """A trie that stores its edges in one hash index, for vectorized traversal from all text positions."""

    def __init__(self, words: Sequence[str]):
        edges: dict[int, int] = {}
        terminal_nodes = []
        for word in words:
            node = 0
            for char in word:
                node = edges.setdefault(
                    node << _CODE_POINT_BITS | ord(char), len(edges) + 1
                )
            terminal_nodes.append(node)
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._word_at = np.full(len(edges) + 1, -1)
        self._word_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def matches(
        self, chars: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield dictionary matches as ``(length, start positions, word indices)``, shortest first."""
        starts = np.flatnonzero(chars != _SPACE)
        nodes = np.zeros(len(starts), np.int64)
        length = 0
        while len(starts):
            nodes = (
                self._edges.get_indexer(
                    nodes << _CODE_POINT_BITS | chars[starts + length]
                )
                + 1
            )
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            length += 1
            word_indices = self._word_at[nodes]
            yield length, starts[word_indices >= 0], word_indices[word_indices >= 0]


class PrefixFilter:
    """A Bloom filter containing every word prefix, plus each complete word followed by a space.

    Traversed like a :class:`WordTrie`, it finds every substring that is a word, with few false positives. Its
    size is ``2 ** address_bits`` bits regardless of the words; undersizing it only raises the false positive rate.
    """

    def __init__(
        self,
        address_bits: int,
        max_word_length: int,
        slots: np.ndarray,
        bitmasks: np.ndarray,
    ):
        """Store ``bitmasks`` in the given 64-bit ``slots``, for words of up to ``max_word_length`` characters."""
        self._shift = np.uint64(64 - address_bits)
        self._longest = max_word_length
        self._slots = np.zeros(1 << (address_bits - 6), np.int64)
        self._slots[slots] = bitmasks

    @staticmethod
    def addresses(words: list[str], address_bits: int) -> np.ndarray:
        """Return the distinct bit positions to set for ``words``."""
        chars = _code_points(f"{' '.join(words)} ")
        positions = run_starts(np.fromiter(map(len, words), np.int64) + 1)
        hashes = np.zeros(len(words), np.uint64)
        prefix_hashes = [np.empty(0, np.uint64)]
        while len(positions):
            prefix_hashes.append(hashes := _extend_hashes(hashes, chars[positions]))
            active = chars[positions] != _SPACE
            hashes = hashes[active]
            positions = positions[active] + 1
        return np.unique(
            np.concatenate(prefix_hashes) >> np.uint64(64 - address_bits)
        ).view(np.int64)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the substrings of each text that pass the filter."""
        rows = texts.fill_null("").to_pylist()
        sizes = np.fromiter(map(len, rows), np.int64) + 1
        return pa.concat_arrays(
            [
                self._passing(rows[chunk], sizes[chunk])
                for chunk in chunk_by_size(sizes, _CHUNK_CHARS)
            ]
        )

    def _passing(self, rows: list[str], sizes: np.ndarray) -> pa.ListArray:
        chars = _code_points(joined := f"{' '.join(rows)} ")
        starts, hashes, spans = (
            np.arange(len(chars)),
            np.zeros(len(chars), np.uint64),
            [],
        )
        for length in range(1, self._longest + 1):
            next_chars = chars[starts + length - 1]
            hashes = _extend_hashes(hashes, next_chars)
            active = (next_chars != _SPACE) & self._has(hashes)
            if not active.any():
                break
            starts, hashes = starts[active], hashes[active]
            is_word = self._has(_extend_hashes(hashes, np.int32(_SPACE)))
            spans += ((start, start + length) for start in starts[is_word].tolist())
        spans.sort()
        counts = np.diff(
            np.searchsorted([start for start, _ in spans], np.cumsum(sizes)), prepend=0
        )
        return to_lists(
            counts, pa.array([joined[start:end] for start, end in spans], pa.string())
        )

    def _has(self, hashes: np.ndarray) -> np.ndarray:
        addresses = (hashes >> self._shift).view(np.int64)
        return (self._slots[addresses >> 6] >> (addresses & 63)) & 1 == 1


class LongestMatchSplitter:
    """Segments each run of Han characters by forward maximum matching against a dictionary."""

    def __init__(self, entries: pa.Table):
        self._trie = WordTrie(entries["word"].to_pylist())

    def __call__(self, texts: pa.Array) -> pa.Array:
        return _insert_spaces(texts, self._boundaries)

    def _boundaries(self, chars: np.ndarray) -> np.ndarray:
        word_lengths = np.ones(len(chars), np.int64)
        for length, starts, _ in self._trie.matches(chars):
            word_lengths[starts] = length
        return _mark_reachable(word_lengths, _is_han(chars))


class MaxScoreSplitter:
    """Segments text into the sequence of known and unknown words with the highest total score.

    ``entries`` provides a ``word_score`` for known words and a ``char_score`` for single characters. An
    unknown word's score is the sum of its character scores plus ``length_scores[length - 1]``.
    """

    def __init__(
        self, entries: pa.Table, length_scores: Sequence[float], new_char_score: float
    ):
        self._trie = WordTrie(entries["word"].to_pylist())
        self._word_scores = entries["word_score"].fill_null(-np.inf).to_numpy()
        self._char_scores = entries["char_score"].fill_null(new_char_score).to_numpy()
        self._length_scores = length_scores
        self._new_char_score = new_char_score

    def __call__(self, texts: pa.Array) -> pa.Array:
        return _insert_spaces(texts, self._boundaries)

    def _candidates(
        self, chars: np.ndarray, remaining_chars: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the start positions, end positions and scores of all candidate words."""
        char_scores = np.full(len(chars), self._new_char_score)
        for length, starts, word_indices in self._trie.matches(chars):
            if length == 1:
                char_scores[starts] = self._char_scores[word_indices]
            yield starts, starts + length, self._word_scores[word_indices]
        for length, length_score in enumerate(self._length_scores, start=1):
            starts = np.flatnonzero(remaining_chars >= length)
            char_score_sums = sum(
                char_scores[starts + offset] for offset in range(length)
            )
            yield starts, starts + length, length_score + char_score_sums

    def _boundaries(self, chars: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero(chars == _SPACE)
        remaining_chars = np.repeat(spaces, np.diff(spaces, prepend=-1)) - np.arange(
            len(chars)
        )
        starts, ends, scores = map(
            np.concatenate, zip(*self._candidates(chars, remaining_chars))
        )
        order = np.argsort(remaining_chars[starts])
        starts = starts[order]
        ends = ends[order]
        scores = scores[order]

        # Right-to-left Viterbi search, vectorized across all space-delimited spans.
        best_scores = np.where(remaining_chars == 0, 0.0, -np.inf)
        step_offsets = np.cumsum(np.bincount(remaining_chars[starts])).tolist()
        for step in map(slice, step_offsets, step_offsets[1:]):
            np.maximum.at(
                best_scores, starts[step], scores[step] + best_scores[ends[step]]
            )

        is_optimal = scores + best_scores[ends] == best_scores[starts]
        word_lengths = np.ones(len(chars), np.int64)
        np.maximum.at(word_lengths, starts[is_optimal], (ends - starts)[is_optimal])
        return _mark_reachable(word_lengths, remaining_chars > 0)


class MinCostSplitter(MaxScoreSplitter):
    """Segments each Han run into the ``word`` sequence with the lowest total ``cost``. Other text is unchanged."""

    def __init__(self, entries: pa.Table, unlisted_cost: int):
        scores = {
            "word": entries["word"],
            "word_score": -entries["cost"].to_numpy().astype(float),
            # A character in the dictionary always uses its own cost, never ``unlisted_cost``.
            "char_score": np.full(len(entries), -np.inf),
        }
        super().__init__(pa.table(scores), [-unlisted_cost], 0.0)

    def _boundaries(self, chars: np.ndarray) -> np.ndarray:
        return super()._boundaries(np.where(_is_han(chars), chars, _SPACE))


def _extend_hashes(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Update each incremental string hash with one more character."""
    hashes = (hashes + chars.astype(np.uint64) + np.uint64(1)) * _MULTIPLIER
    return (hashes ^ hashes >> np.uint64(32)) * _MULTIPLIER


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _is_han(chars: np.ndarray) -> np.ndarray:
    return np.any(
        [(first <= chars) & (chars <= last) for first, last in HAN_RANGES], axis=0
    )


def _mark_reachable(word_lengths: np.ndarray, run_mask: np.ndarray) -> np.ndarray:
    """Mark the positions reached by advancing word by word from the start to the end of each run in ``run_mask``."""
    visited = run_mask & ~np.roll(run_mask, 1)
    positions = np.flatnonzero(visited)
    while len(positions):
        positions = positions + word_lengths[positions]
        visited[positions] = True
        positions = positions[run_mask[positions]]
    return visited


def _insert_spaces(
    texts: pa.Array, find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> pa.Array:
    """Insert a space at each word boundary that is not already adjacent to one. Nulls are preserved."""

    def segment_batch(batch: pa.Array) -> pa.Array:
        rows = batch.fill_null("").to_pylist()
        chars = _code_points(f"{' '.join(rows)} ")
        non_space = chars != _SPACE
        split_points = np.flatnonzero(
            find_boundaries(chars) & non_space & np.roll(non_space, 1)
        )
        segmented = np.insert(chars, split_points, _SPACE).tobytes().decode("utf-32-le")
        ends = np.cumsum(np.fromiter(map(len, rows), np.int64) + 1)
        ends = (ends + np.searchsorted(split_points, ends)).tolist()
        result = [segmented[start : end - 1] for start, end in zip([0, *ends], ends)]
        return pa.array(
            result, pa.string(), mask=batch.is_null().to_numpy(zero_copy_only=False)
        )

    return apply_in_slices(segment_batch, texts)
