"""Sequence packing plans computed from a length histogram alone.

A pattern lists the lengths that share one sequence. The method follows Krell et al., "Efficient
Sequence Packing without Cross-contamination" (2021). Its cost depends on the sequence capacity,
not on the number of items to pack.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

# The (length, occurrences) pairs that make up one sequence.
Pattern = tuple[tuple[int, int], ...]
Plan = list[tuple[Pattern, int]]

_FIT_STEPS = 400


def enumerate_patterns(
    histogram: np.ndarray, max_depth: int, num_variants: int
) -> np.ndarray:
    """Return patterns of up to ``max_depth`` observed lengths that fill a sequence exactly, one per row.

    All pairs are listed. Longer patterns would number in the millions, so ``num_variants`` of each size
    are sampled per starting length, weighting the other lengths by frequency. Rows are zero-padded.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    cumulative_counts = np.cumsum(histogram)
    rng = np.random.default_rng(0)
    candidates = []
    for size in range(2, max_depth + 1):
        patterns = np.zeros((len(lengths) * num_variants, max_depth), np.int64)
        patterns[:, 0] = np.repeat(lengths, num_variants)
        for column in range(1, size - 1):
            num_eligible = cumulative_counts[capacity - patterns.sum(axis=1)]
            sampled = np.searchsorted(
                cumulative_counts,
                rng.random(len(patterns)) * num_eligible,
                side="right",
            )
            patterns[:, column] = np.where(num_eligible > 0, sampled, 0)
        patterns[:, -1] = remainder = capacity - patterns.sum(axis=1)
        candidates.append(patterns[(remainder == 0) | (histogram[remainder] > 0)])
    return np.unique(np.sort(np.concatenate(candidates), axis=1)[:, ::-1], axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Uses accelerated projected gradient descent because the matrix is large and very sparse.
    """
    columns = np.ascontiguousarray(patterns.T)

    def count_lengths(repeats: np.ndarray) -> np.ndarray:
        counts = sum(np.bincount(column, repeats, len(histogram)) for column in columns)
        return np.append(0, counts[1:])

    # The row sums of the normal matrix bound the curvature, giving a safe step size for each pattern.
    step_size = 1 / count_lengths(np.ones(len(patterns)))[columns].sum(axis=0)
    repeats = lookahead = np.zeros(len(patterns))
    for iteration in range(_FIT_STEPS):
        updated = np.maximum(
            lookahead
            - step_size * (count_lengths(lookahead) - histogram)[columns].sum(axis=0),
            0,
        )
        repeats, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - repeats
        )
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[Plan, list[int]]:
    """Round repeat counts without exceeding the available items. Return the plan and the residual histogram."""
    plan, residual = [], histogram.tolist()
    rounded = np.rint(repeats).astype(np.int64)
    for row in np.argsort(-repeats, kind="stable")[: np.count_nonzero(rounded)]:
        pattern = tuple(Counter(filter(None, patterns[row].tolist())).items())
        if count := min(
            int(rounded[row]),
            *(residual[length] // occurrences for length, occurrences in pattern),
        ):
            plan.append((pattern, count))
            for length, occurrences in pattern:
                residual[length] -= occurrences * count
    return plan, residual


def best_fit(histogram: list[int]) -> Plan:
    """Pack items with best-fit decreasing, updating identical sequences as a group."""
    capacity = len(histogram) - 1
    patterns_by_gap: dict[int, Plan] = defaultdict(
        list, {capacity: [((), sum(histogram))]}
    )
    gaps = [capacity]

    def add_pattern(gap: int, pattern: Pattern, count: int) -> None:
        if count:
            patterns_by_gap[gap].append((pattern, count))
            insort(gaps, gap)

    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            gap = gaps.pop(bisect_left(gaps, length))
            pattern, count = patterns_by_gap[gap].pop()
            occurrences = min(gap // length, remaining)
            num_filled = min(count, remaining // occurrences)
            add_pattern(gap, pattern, count - num_filled)
            add_pattern(
                gap - occurrences * length,
                (*pattern, (length, occurrences)),
                num_filled,
            )
            remaining -= num_filled * occurrences
    return [entry for gap in range(capacity) for entry in patterns_by_gap[gap]]


def plan_sequences(
    histogram: np.ndarray, max_depth: int = 4, num_variants: int = 8
) -> Plan:
    """Return patterns and repeat counts that pack every item once. ``histogram[n]`` counts items of length n.

    When short items are scarce, deep patterns consume those needed to pair with long residual items.
    Every depth down to pairs is therefore fitted, and the plan with the fewest sequences is returned.
    """
    plans = []
    for depth in range(max_depth, 1, -1):
        patterns = enumerate_patterns(histogram, depth, num_variants)
        fitted_plan, residual = round_repeats(
            patterns, fit_repeats(patterns, histogram), histogram
        )
        plans.append(fitted_plan + best_fit(residual))
    return min(plans, key=lambda plan: sum(repeats for _, repeats in plan))
