"""Spaced seed hashing: hash token windows under masks that ignore some positions."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np

from topicloom.llm.kernels.texts import GOLDEN_RATIO_64, mix64


def partition_positions(width: int, max_substitutions: int) -> list[range]:
    """Partition a window's positions round-robin into ``max_substitutions + 2`` groups.

    Each mask keeps two groups. At least two groups contain no substitution, so windows that differ in
    at most ``max_substitutions`` positions match under at least one mask.
    """
    num_groups = max_substitutions + 2
    return [range(start, width, num_groups) for start in range(num_groups)]


def iter_seed_hashes(
    tokens: np.ndarray, width: int, max_substitutions: int
) -> Iterator[np.ndarray]:
    """Yield one array per mask with the hash of every sliding window of tokens."""
    num_windows = max(len(tokens) - width + 1, 0)
    weights = mix64(
        (np.arange(width, dtype=np.uint64) + np.uint64(width << 16)) * GOLDEN_RATIO_64
    ) | np.uint64(1)
    group_hashes = [
        sum(
            tokens[position : position + num_windows] * weights[position]
            for position in group
        )
        for group in partition_positions(width, max_substitutions)
    ]
    return (left + right for left, right in combinations(group_hashes, 2))
