"""Banded alignment of word sequences using the bit-vector algorithm of Myers (1999)."""

from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np

_STRIP_SIZE = 512
_INITIAL_BAND_WIDTH = 128
_HISTOGRAM_BINS = 1024


def banded_distance(
    short: list[int], long: list[int], band_width: int, strip_size: int = _STRIP_SIZE
) -> int:
    """Return the edit distance if it is at most ``band_width``, otherwise some value above ``band_width``.

    ``short`` is aligned one strip at a time, against only the columns inside the band, so
    memory does not grow with the product of the lengths.
    """
    length_diff = len(long) - len(short)
    slack = max(band_width - length_diff, 0) // 2
    # The previous strip's bottom row, stored as its value at ``first_column`` and the deltas between columns.
    base_distance = 0
    first_column = 0
    deltas = [1] * len(long)
    for top in range(0, len(short), strip_size):
        strip = short[top : top + strip_size]
        start = max(top - slack, 0)
        base_distance += sum(deltas[first_column:start]) + len(strip)
        first_column = start
        match_masks = defaultdict(int)
        for row, word in enumerate(strip):
            match_masks[word] |= 1 << row
        last_row = len(strip) - 1
        full_mask = (1 << len(strip)) - 1
        v_pos, v_neg = full_mask, 0
        for column in range(
            first_column, min(top + len(strip) + length_diff + slack, len(long))
        ):
            eq_mask = match_masks.get(long[column], 0)
            delta_in = deltas[column]
            x_v = eq_mask | v_neg
            eq_mask |= delta_in < 0
            x_h = (((eq_mask & v_pos) + v_pos) ^ v_pos) | eq_mask
            h_pos, h_neg = v_neg | ~(x_h | v_pos), v_pos & x_h
            deltas[column] = (h_pos >> last_row & 1) - (h_neg >> last_row)
            h_pos = h_pos << 1 | (delta_in > 0)
            h_neg = h_neg << 1 | (delta_in < 0)
            v_pos = (h_neg | ~(x_v | h_pos)) & full_mask
            v_neg = h_pos & x_v
    return base_distance + sum(deltas[first_column:])


def allowed_edits(length: int | np.ndarray, similarity: float) -> np.ndarray:
    """Return the maximum allowed edit distance, given the ``length`` of the longer sequence."""
    return np.floor(length * (1 - similarity) + 1e-9).astype(np.int64)


def are_similar(left: np.ndarray, right: np.ndarray, similarity: float) -> bool:
    """Check whether edit similarity meets the threshold. The band starts as one diagonal and widens as needed."""
    short, long = sorted((left, right), key=len)
    max_edits = int(allowed_edits(len(long), similarity))
    if len(long) - len(short) > max_edits:
        return False
    for _ in ("start", "end"):
        prefix_length = np.argmax(np.append(short != long[: len(short)], True))
        short = short[prefix_length:][::-1]
        long = long[prefix_length:][::-1]
    band_width = 0
    distance = len(long) - np.count_nonzero(short == long[: len(short)])
    short, long = short.tolist(), long.tolist()
    if distance > max_edits and len(set(long).difference(short)) > max_edits:
        return False
    while distance > max_edits > band_width:
        band_width = min(max(8 * band_width, _INITIAL_BAND_WIDTH), max_edits)
        distance = banded_distance(short, long, band_width)
    return bool(distance <= max_edits)


def spanning_matches(
    sequences: list[np.ndarray],
    groups: np.ndarray,
    candidates: Iterable[tuple[int, np.ndarray]],
    similarity: float,
    accept: Callable[[np.ndarray, np.ndarray], bool],
) -> np.ndarray:
    """Return a spanning forest over ``groups``, using candidate pairs that are similar and pass ``accept``.

    Alignment is skipped if a pair is already connected, or if its word histograms alone rule out a match.
    """
    lengths = np.array(list(map(len, sequences)))
    bin_counts = [
        np.bincount(words % _HISTOGRAM_BINS, minlength=_HISTOGRAM_BINS)
        for words in sequences
    ]
    histograms = np.array(bin_counts, np.int32)
    groups = groups.copy()
    links = []
    for source, targets in candidates:
        targets = targets[groups[targets] != groups[source]]
        max_lengths = np.maximum(lengths[targets], lengths[source])
        min_edits = max_lengths - np.minimum(
            histograms[targets], histograms[source]
        ).sum(axis=1)
        for target in targets[min_edits <= allowed_edits(max_lengths, similarity)]:
            pair = sequences[source], sequences[target]
            if (
                groups[target] != groups[source]
                and are_similar(*pair, similarity)
                and accept(*pair)
            ):
                groups[groups == groups[target]] = groups[source]
                links.append((source, target))
    return np.array(links, np.int64).reshape(-1, 2)
