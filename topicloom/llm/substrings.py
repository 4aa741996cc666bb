"""Remove repeated passages, using a count-min sketch as a prefilter.

Documents are hashed into bounded-size partitions (``part``), and the window hash space is split into
bounded-size slices. The sketch grows with the corpus, so it is never collected in one place: one task
merges each slice and returns one bit per window to every partition. Partitions can recompute their
sorted windows, so these messages need no ids or positions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.kernels.arrays import run_ids
from topicloom.llm.documents import document_key
from topicloom.llm.kernels.texts import (
    CACHE_BYTES,
    GOLDEN_RATIO_64,
    Words,
    batch_by_bytes,
    mix64,
    window_hashes,
)

_MESSAGE_SCHEMA = "part long, slice long, flags binary, entries binary"
_RESULT_SCHEMA = (
    "doc_id long, text_hash long, text string, n_words long, n_removed long"
)

_SKETCH_DEPTH = 3
_COUNTERS_PER_WINDOW = 4


class _WindowPartition:
    """The distinct windows of one document partition, sorted by 128-bit fingerprint and therefore by slice."""

    def __init__(self, documents: pa.Table, width: int, slices: int):
        self.number = documents["part"][0].as_py()
        is_duplicate_doc = documents["copies"].to_numpy() > 1
        columns = []
        for rows, texts in batch_by_bytes(documents["text"], CACHE_BYTES):
            words = Words(texts)
            counts, starts = words.windows(width)
            high, low = (
                window_hashes(words.hashes(seed), width)[starts] for seed in range(2)
            )
            columns.append((high, low, np.repeat(is_duplicate_doc[rows], counts)))
        high, low, in_duplicate_doc = map(np.concatenate, zip(*columns))

        order = np.argsort(high)
        high = high[order]
        if np.any((high[1:] == high[:-1]) & (np.diff(low[order]) != 0)):
            order = order[np.lexsort((low[order], high))]
        low = low[order]
        is_first = np.ones(len(order), bool)
        is_first[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])

        self.high = high[is_first]
        self.low = low[is_first]
        self.entry_of_window = np.empty(len(order), np.int64)
        self.entry_of_window[order] = np.cumsum(is_first) - 1
        self.seen_twice = np.diff(np.flatnonzero(is_first), append=len(order)) > 1
        self.seen_twice[self.entry_of_window[in_duplicate_doc]] = True
        self._slice = (self.high >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)

    def slices(self) -> Iterator[tuple[int, slice]]:
        """Iterate over the id and entry range of each slice that has windows in this partition."""
        starts = np.flatnonzero(
            np.diff(self._slice.view(np.int64), prepend=-1)
        ).tolist()
        ends = [*starts[1:], len(self._slice)]
        return zip(self._slice[starts].tolist(), map(slice, starts, ends))

    def flagged(self, responses: pa.Table) -> np.ndarray:
        """Unpack the per-slice response bitmaps into one flag per entry."""
        flags = np.zeros(len(self.high), bool)
        slice_spans = dict(self.slices())
        for slice_id, bits in zip(
            responses["slice"].to_pylist(), responses["flags"].to_pylist()
        ):
            span = slice_spans[slice_id]
            flags[span] = _unpack_bits(bits)[: span.stop - span.start]
        return flags


def _unpack_bits(bits: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8)).view(bool)


def _build_message_table(
    rows: list[tuple[int, int, np.ndarray | None, np.ndarray | None]],
) -> pa.Table:
    part_ids, slice_ids, flags, entries = zip(*rows) if rows else [()] * 4
    return pa.table(
        {
            "part": pa.array(part_ids, pa.int64()),
            "slice": pa.array(slice_ids, pa.int64()),
            "flags": pa.array(
                [
                    b"" if mask is None else np.packbits(mask).tobytes()
                    for mask in flags
                ],
                "binary",
            ),
            "entries": pa.array(
                [b"" if values is None else values.tobytes() for values in entries],
                "binary",
            ),
        }
    )


def _entries(messages: pa.Table, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated entries of all messages and the split indices between messages."""
    blobs = messages["entries"].to_pylist()
    return (
        np.frombuffer(b"".join(blobs), kind),
        np.cumsum(list(map(len, blobs)))[:-1] // kind.itemsize,
    )


def _build_sketch(part: _WindowPartition) -> pa.Table:
    """Build a partition's sketch, stored as a list of increments because its counters are sparse.

    In each increment, 31 bits select a counter in every sketch row, and the low bit means add 2 instead of 1.
    """
    increments = part.low.astype(np.uint32) << np.uint32(1) | part.seen_twice
    return _build_message_table(
        [
            (part.number, slice_id, None, increments[span])
            for slice_id, span in part.slices()
        ]
    )


def estimate_counts(keys: np.ndarray, increments: np.ndarray, width: int) -> np.ndarray:
    """Add increments to a count-min sketch and return each key's estimated total. Never underestimates."""
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    hashes = keys.astype(np.uint64)
    for _ in range(_SKETCH_DEPTH):
        hashes = mix64(hashes + GOLDEN_RATIO_64)
        buckets = ((hashes >> np.uint64(32)) * np.uint64(width) >> np.uint64(32)).view(
            np.int64
        )
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, increments)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _merge_sketches(sketches: pa.Table) -> pa.Table:
    """Merge one slice of all sketches and flag each partition's potentially repeated windows."""
    increments, bounds = _entries(sketches, np.dtype(np.uint32))
    estimates = estimate_counts(
        increments >> 1, (increments & 1) + 1, _COUNTERS_PER_WINDOW * len(increments)
    )
    slice_id = sketches["slice"][0].as_py()
    masks = np.split(estimates > 1, bounds)
    return _build_message_table(
        [
            (part_id, slice_id, mask, None)
            for part_id, mask in zip(sketches["part"].to_pylist(), masks)
        ]
    )


def _select_candidate_windows(part: _WindowPartition, estimates: pa.Table) -> pa.Table:
    """Return the full fingerprints of the windows that the sketch flagged as potentially repeated."""
    flags = part.flagged(estimates)
    fingerprints = np.stack([part.high, part.low], axis=1)
    flagged_slices = (
        (slice_id, span) for slice_id, span in part.slices() if flags[span].any()
    )
    return _build_message_table(
        [
            (part.number, slice_id, flags[span], fingerprints[span][flags[span]])
            for slice_id, span in flagged_slices
        ]
    )


def _verify_candidate_windows(suspects: pa.Table) -> pa.Table:
    """Group one slice's candidates by full fingerprint and unflag those found in only one partition."""
    fingerprints, bounds = _entries(suspects, np.dtype((np.uint64, 2)))
    order = np.lexsort(fingerprints.T)
    duplicate_indices = np.flatnonzero(
        ~np.diff(fingerprints[order], axis=0).any(axis=1)
    )
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[duplicate_indices]] = is_duplicate[
        order[duplicate_indices + 1]
    ] = True

    slice_id = suspects["slice"][0].as_py()
    responses = []
    requests = zip(
        suspects["part"].to_pylist(), map(_unpack_bits, suspects["flags"].to_pylist())
    )
    for (part_id, flags), confirmed in zip(requests, np.split(is_duplicate, bounds)):
        flags[np.flatnonzero(flags)] = confirmed
        responses.append((part_id, slice_id, flags, None))
    return _build_message_table(responses)


def _remove_repeated_windows(
    documents: pa.Table, repeated: np.ndarray, width: int
) -> pa.Table:
    """Remove every word covered by a flagged window. ``repeated`` has one flag per window, in text order."""
    results = []
    for rows, texts in batch_by_bytes(documents["text"], CACHE_BYTES):
        words = Words(texts)
        _, starts = words.windows(width)
        starts, repeated = starts[repeated[: len(starts)]], repeated[len(starts) :]
        coverage_deltas = np.zeros(words.counts.sum() + 1, np.int64)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + width] -= 1
        covered = np.cumsum(coverage_deltas)[:-1] > 0
        columns = {
            "doc_id": documents["doc_id"][rows],
            "text_hash": documents["text_hash"][rows],
            "text": words.joined(~covered).cast(pa.string()),
            "n_words": words.counts,
            "n_removed": np.bincount(
                run_ids(words.counts)[covered], minlength=len(texts)
            ),
        }
        results.append(pa.table(columns))
    return pa.concat_tables(results)


def remove_repeated_passages(
    documents: DataFrame, width: int = 35, part_bytes: int = 6 << 20
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed,
    including the first and those within a single document. Repeats are detected on the original input
    only. The sketch can only overestimate, so there are no false negatives, and candidates are verified
    by 128-bit fingerprint. A task holds about ``part_bytes`` of text at a time; this never affects the result.

    Returns ``doc_id``, ``text`` (the remaining words joined by single spaces), ``n_words`` and ``n_removed``
    for every input row; other columns are dropped. Null text has no words, and text shorter than a window
    keeps all of its words. Ids may be null or non-unique. Duplicate rows count as repeats. Empty input
    gives empty output. A very long text is processed by a single task, at a cost linear in its length.
    """
    if width < 1:
        raise ValueError(f"width must be positive: {width}")
    rows = documents.select(document_key().alias("key"), "text").select(
        "key.doc_id", "key.text_hash", "text"
    )
    doc_stats = rows.groupBy("doc_id", "text_hash").agg(
        F.count("*").alias("copies"), F.max(F.octet_length("text")).alias("bytes")
    )
    max_copies, total_bytes = (
        value or 0
        for value in doc_stats.agg(
            F.max("copies"), F.sum("bytes") + 64 * F.count("*")
        ).first()
    )
    num_parts = total_bytes // part_bytes + 1
    num_slices = num_parts // 2 + 1

    # Duplicate rows hash to the same partition, so collapse them into one row with a count to avoid skew.
    deduplicated = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    with_counts = (
        deduplicated if max_copies > 1 else rows.withColumn("copies", F.lit(1))
    )

    def group_by_part():
        """Build a new grouping for each pass. The plans are identical, so Spark shuffles the texts only once."""
        partitioned = with_counts.withColumn(
            "part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(num_parts))
        )
        return partitioned.toDF(*partitioned.columns).groupBy("part")

    def build_part_sketch(part: pa.Table) -> pa.Table:
        return _build_sketch(_WindowPartition(part, width, num_slices))

    def select_candidates(part: pa.Table, responses: pa.Table) -> pa.Table:
        return _select_candidate_windows(
            _WindowPartition(part, width, num_slices), responses
        )

    def remove_repeats(part: pa.Table, responses: pa.Table) -> pa.Table:
        windows = _WindowPartition(part, width, num_slices)
        repeated = windows.flagged(responses) | windows.seen_twice
        return _remove_repeated_windows(part, repeated[windows.entry_of_window], width)

    sketches = group_by_part().applyInArrow(build_part_sketch, _MESSAGE_SCHEMA)
    estimates = sketches.groupBy("slice").applyInArrow(_merge_sketches, _MESSAGE_SCHEMA)
    candidates = (
        group_by_part()
        .cogroup(estimates.groupBy("part"))
        .applyInArrow(select_candidates, _MESSAGE_SCHEMA)
    )
    confirmed = candidates.groupBy("slice").applyInArrow(
        _verify_candidate_windows, _MESSAGE_SCHEMA
    )
    cleaned = (
        group_by_part()
        .cogroup(confirmed.groupBy("part"))
        .applyInArrow(remove_repeats, _RESULT_SCHEMA)
    )
    if max_copies > 1:
        join_key = F.struct("doc_id", "text_hash").alias("key")
        cleaned = rows.select(join_key).join(cleaned.select(join_key, "*"), "key")
    return cleaned.select("doc_id", "text", "n_words", "n_removed")
