from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from topicloom.llm.kernels.patterns import (
    best_fit,
    enumerate_patterns,
    fit_repeats,
    plan_sequences,
)
from topicloom.llm.packing import assemble_sequences, pack_sequences, pack_large_rows

SCHEMA = "doc_id long, length long"


def count_sequences(plan):
    return sum(repeats for _, repeats in plan)


def best_fit_sequence_count(lengths, capacity):
    """Return the number of sequences used by best-fit decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_space = min(
            (space for space in free_space if space >= length), default=capacity
        )
        free_space = [*free_space, capacity] if best_space == capacity else free_space
        free_space[free_space.index(best_space)] -= length
    return len(free_space)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 24), max_size=120))
def test_plans_use_each_piece_once_and_respect_capacity(lengths):
    histogram = np.bincount(np.array(lengths, int), minlength=25)
    assert count_sequences(best_fit(histogram.tolist())) == best_fit_sequence_count(
        lengths, 24
    )
    packed_counts = Counter()
    for pattern, repeats in plan_sequences(histogram):
        assert 0 < sum(length * count for length, count in pattern) <= 24
        for length, count in pattern:
            packed_counts[length] += count * repeats
    assert packed_counts == Counter(lengths)


def optimal_sequence_count(lengths, capacity, free_space=()):
    """Return the minimum number of sequences, found by exhaustive search."""
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    choices = [
        (*free_space[:i], space - first, *free_space[i + 1 :])
        for i, space in enumerate((*free_space, capacity))
        if space >= first
    ]
    return min(
        optimal_sequence_count(rest, capacity, choice)
        for choice in {tuple(sorted(choice)) for choice in choices}
    )


def test_plans_are_usually_optimal_and_use_at_most_one_extra_sequence():
    excess = Counter(
        count_sequences(plan_sequences(np.bincount(lengths, minlength=25)))
        - optimal_sequence_count(sorted(lengths)[::-1], 24)
        for lengths in np.random.default_rng(0).integers(3, 18, (100, 9))
    )
    assert set(excess) <= {0, 1} and excess[0] >= 95


def test_fit_repeats_satisfies_nnls_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(0).integers(1000, size=32))
    patterns = enumerate_patterns(histogram, 4, 8)
    assert (patterns.sum(axis=1) == 32).all()
    pattern_matrix = np.array(
        [np.bincount(pattern, minlength=33)[1:] for pattern in patterns]
    )
    repeats = fit_repeats(patterns, histogram)
    gradient = pattern_matrix @ (repeats @ pattern_matrix - histogram[1:])
    assert (
        repeats.min() >= 0
        and gradient.min() > -1
        and np.abs(gradient[repeats > 0]).max() < 1
    )


def test_pattern_packing_beats_best_fit_on_adversarial_input():
    histogram = np.bincount(
        [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200, minlength=101
    )
    assert (
        count_sequences(plan_sequences(histogram)),
        count_sequences(best_fit(histogram.tolist())),
    ) == (900, 1100)


@pytest.mark.parametrize("count", [300, 5000, 1_000_000])
@pytest.mark.parametrize("shape", ["skewed", "uniform", "middling"])
def test_plans_are_no_worse_than_best_fit_within_tolerance(shape, count):
    rng = np.random.default_rng(0)
    lengths = {
        "skewed": rng.lognormal(4.8, 1, count).astype(int) % 512 + 1,
        "uniform": rng.integers(1, 513, count),
        "middling": rng.integers(125, 375, count),
    }
    histogram = np.bincount(lengths[shape], minlength=513)
    assert (
        count_sequences(plan_sequences(histogram))
        <= 1.001 * count_sequences(best_fit(histogram.tolist())) + 1
    )


@pytest.mark.usefixtures("many_partitions")
def test_offsets_are_contiguous_and_independent_of_partitioning(table):
    lengths = np.random.default_rng(0).integers(1, 40, 600).tolist()
    rows = [*enumerate(lengths), *[(None, 64)] * 30, *[(5, 1)] * 400]
    pieces_df = table([(*row, "old") for row in rows], f"{SCHEMA}, offset string")
    packed_df = pack_sequences(pieces_df, 64)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id"]
    packed_rows = packed_df.select(
        "sequence_id", "offset", "doc_id", "length"
    ).collect()
    assert Counter(row[2:] for row in packed_rows) == Counter(rows)
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row[:2]):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) == 64 and len(sequence_lengths) == -(
        -sequence_lengths.total() // 64
    )
    assert_rows_equal(
        pack_sequences(pieces_df.repartition(3), 64).select(
            "sequence_id", "offset", "doc_id", "length"
        ),
        packed_rows,
    )


def test_assembles_pieces_in_offset_order(spark):
    rows = [(0, 2, None, 1, b"cccc"), (0, 0, 9, 2, b"aaaabbbb"), (1, 0, 3, 1, b"dddd")]
    packed_df = spark.createDataFrame(
        rows,
        "sequence_id long, offset long, doc_id long, length long, token_ids binary",
    )
    assert_rows_equal(
        assemble_sequences(packed_df),
        [(0, [9, None], [2, 1], b"aaaabbbbcccc"), (1, [3], [1], b"dddd")],
    )


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(table, length):
    with pytest.raises(ValueError, match="does not fit"):
        pack_sequences(table([(1, 5), (2, length)], SCHEMA), 64)


def test_empty_input_returns_no_sequences(table):
    assert pack_sequences(table([], SCHEMA), 64).collect() == []


@pytest.mark.usefixtures("either_plan")
def test_pack_large_rows_matches_pack_sequences(spark):
    rows = [(None if i % 7 else i, i % 30 + 1, bytes(i % 3)) for i in range(300)]
    pieces_df = spark.createDataFrame(rows, "number long, length int, row binary")
    expected = sorted(map(repr, pack_sequences(pieces_df, 32).collect()))
    assert (
        sorted(map(repr, pack_large_rows(pieces_df.repartition(5), 32).collect()))
        == expected
    )
    assert pack_large_rows(pieces_df.limit(0), 32).collect() == []
