"""Detect benchmark contamination in training documents using spaced seeds, which tolerate token substitutions."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicloom.cluster import broadcast_if_small, checkpoint, share
from topicloom.kernels.arrays import from_matrix, run_starts
from topicloom.llm.documents import (
    document_key,
    limit_text_batches,
    unpack_columns,
    join_findings,
)
from topicloom.llm.kernels.spaced_seeds import iter_seed_hashes
from topicloom.llm.kernels.texts import CACHE_BYTES, Words, batch_by_bytes

# Cap the Bloom filter of benchmark seeds at 32 MiB, regardless of benchmark size.
_MAX_FILTER_ADDRESS_BITS = 28
_FILTER_BITS_PER_SEED = 256


class _SeedBloomFilter:
    """A blocked Bloom filter of benchmark seeds. Each seed sets three bits in a single 64-bit word."""

    def __init__(self, seeds: DataFrame):
        word_bits = (
            min(
                (_FILTER_BITS_PER_SEED * (seeds.count() + 1)).bit_length(),
                _MAX_FILTER_ADDRESS_BITS,
            )
            - 6
        )
        self._word_shift = 64 - word_bits
        self._bit_shifts = [self._word_shift - 6 * probe for probe in (1, 2, 3)]
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in self._bit_shifts
        )
        word_index = F.shiftrightunsigned("seed", self._word_shift).alias("word")
        word_masks = (
            seeds.groupBy(word_index)
            .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        self._words = np.zeros(1 << word_bits, np.uint64)
        self._words[word_masks["word"].to_numpy()] = (
            word_masks["bits"].to_numpy().view(np.uint64)
        )

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of seeds that may be in the benchmark, with few false positives and no false negatives."""
        words = self._words[(seeds >> np.uint64(self._word_shift)).view(np.int64)]
        indices = np.flatnonzero(words != 0)
        for shift in self._bit_shifts:
            bit = seeds[indices] >> np.uint64(shift) & np.uint64(63)
            indices = indices[words[indices] >> bit & np.uint64(1) == 1]
        return indices


@dataclass(frozen=True)
class SpacedSeedMatcher:
    """Finds overlaps between documents and the items of a benchmark table of ``(item_id, text)``.

    Tokens are lowercased runs of letters and digits. A document overlaps an item if ``window``
    consecutive tokens from each differ in at most ``substitutions`` positions. The seed masks find every
    such overlap. An item shorter than a window must match in full, with proportionally fewer substitutions.
    An item with fewer than ``min_tokens`` tokens is too short to distinguish leakage from chance: it must
    match exactly, and is reported without marking the document as ``contaminated``.

    Null and empty texts on either side never match. Ids may be null or duplicated. Rows with the same
    id and text count as one document or item. If the benchmark is empty, no document is contaminated.
    Other columns are ignored. Time and memory scale linearly with text length.
    """

    window: int = 13
    substitutions: int = 2
    min_tokens: int = 8

    def __post_init__(self):
        if not (
            0 <= self.substitutions <= self.window - 2
            and 1 <= self.min_tokens <= self.window
        ):
            raise ValueError(
                f"two tokens of a window must match, and min_tokens must lie within it: {self}"
            )

    def overlaps(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return maximal overlaps: ``doc_id``, ``item_id``, ``doc_start``, ``item_start`` and ``length`` in tokens."""
        overlaps = self._overlaps(documents, benchmark)
        return overlaps.select(
            "document.doc_id", "item.item_id", "doc_start", "item_start", "length"
        )

    def report(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated``, ``n_items``, the ``longest_overlap`` and its ``item_id`` for each row.

        ``n_short_items`` separately counts the matched items that are shorter than ``min_tokens``.
        """
        per_item = (
            self._overlaps(documents, benchmark)
            .groupBy("document", "item")
            .agg(F.max("length").alias("length"))
        )
        is_leak = F.col("length") >= self.min_tokens
        findings = per_item.groupBy("document").agg(
            F.count_if(is_leak).alias("n_items"),
            F.max(F.when(is_leak, F.col("length"))).alias("longest_overlap"),
            F.min(F.when(is_leak, F.struct(-F.col("length"), "item")))["item"][
                "item_id"
            ].alias("item_id"),
            F.count_if(~is_leak).alias("n_short_items"),
        )
        return join_findings(documents, findings).select(
            "document.doc_id",
            F.col("longest_overlap").isNotNull().alias("contaminated"),
            *(
                F.coalesce(name, F.lit(0)).alias(name)
                for name in ("n_items", "longest_overlap")
            ),
            "item_id",
            F.coalesce("n_short_items", F.lit(0)).alias("n_short_items"),
        )

    def decontaminate(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop rows that overlap an item of at least ``min_tokens`` tokens, and return the rest unchanged."""
        contaminated = (
            self._verified_hits(documents, benchmark, self.min_tokens)
            .select("document")
            .distinct()
        )
        return unpack_columns(join_findings(documents, contaminated, "left_anti"))

    @property
    def _tolerances(self) -> list[int]:
        """The maximum number of substitutions, indexed by window width."""
        scaled = (
            self.substitutions * width // self.window
            for width in range(self.window + 1)
        )
        return [
            count if width >= self.min_tokens else 0
            for width, count in enumerate(scaled)
        ]

    def _overlaps(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Merge verified windows that overlap or are adjacent on the same alignment diagonal."""
        hits = self._verified_hits(documents, benchmark, shortest=1)
        hits = hits.withColumn("diagonal", F.col("doc_start") - F.col("item_start"))
        window = Window.partitionBy("document", "item", "diagonal").orderBy("doc_start")
        hits = hits.distinct().withColumn(
            "gap", F.col("doc_start") - F.lag("doc_start").over(window) > F.col("width")
        )
        runs = hits.withColumn("run", F.count_if("gap").over(window)).groupBy(
            "document", "item", "diagonal", "run"
        )
        return runs.agg(
            F.min("doc_start").alias("doc_start"),
            F.min("item_start").alias("item_start"),
            (F.max(F.col("doc_start") + F.col("width")) - F.min("doc_start")).alias(
                "length"
            ),
        )

    def _verified_hits(
        self, documents: DataFrame, benchmark: DataFrame, shortest: int
    ) -> DataFrame:
        """Join document and benchmark windows on seed, and keep the pairs within the substitution limit."""
        item_key = F.struct("item_id", F.xxhash64("text").alias("text_hash"))
        items = benchmark.select(item_key.alias("key"), "text").distinct()
        all_widths = list(range(shortest, self.window + 1))
        item_seeds = checkpoint(
            self._seeds(items, all_widths, None).toDF(
                "item", "item_start", "seed", "expected"
            )
        )

        widths = [
            width
            for (width,) in item_seeds.select(F.size("expected")).distinct().collect()
        ]
        seed_filter = share(documents.sparkSession, _SeedBloomFilter(item_seeds))
        doc_seeds = self._seeds(
            documents.select(document_key().alias("key"), "text"), widths, seed_filter
        )
        hits = doc_seeds.toDF("document", "doc_start", "seed", "found").join(
            broadcast_if_small(item_seeds), "seed"
        )

        width = F.size("expected")
        mismatches = F.size(
            F.array_remove(F.zip_with("found", "expected", lambda x, y: x == y), True)
        )
        is_match = mismatches <= F.lit(self._tolerances)[width]
        return hits.filter(is_match).select(
            "document", "item", "doc_start", "item_start", width.alias("width")
        )

    def _seeds(
        self,
        texts: DataFrame,
        widths: list[int],
        seed_filter: Broadcast[_SeedBloomFilter] | None,
    ) -> DataFrame:
        """Return one row per ``seed``, with the text's ``key`` and the window's ``start`` and ``tokens``.

        With ``seed_filter``, tasks emit only the seeds that pass it. Without it, the texts are treated as
        benchmark items, and a width below ``window`` applies only to items of exactly that length.
        """
        full_width = self.window
        tolerances = self._tolerances

        def iter_seed_batches(keys: pa.Array, words: Words) -> Iterator[pa.RecordBatch]:
            tokens = words.hashes()
            offsets = run_starts(words.counts)
            ends = np.cumsum(words.counts)
            for width in widths:
                for seeds in iter_seed_hashes(tokens, width, tolerances[width]):
                    starts = (
                        seed_filter.value.passing(seeds)
                        if seed_filter
                        else np.arange(len(seeds))
                    )
                    text_idx = np.searchsorted(ends, starts, side="right")
                    is_valid = starts + width <= ends[text_idx]
                    if not seed_filter and width < full_width:
                        is_valid &= words.counts[text_idx] == width
                    starts = starts[is_valid]
                    text_idx = text_idx[is_valid]
                    windows = from_matrix(
                        tokens[starts[:, None] + np.arange(width)].view(np.int64)
                    )
                    columns = [
                        keys.take(text_idx),
                        starts - offsets[text_idx],
                        seeds[starts].view(np.int64),
                        windows,
                    ]
                    yield pa.record_batch(
                        columns, names=["key", "start", "seed", "tokens"]
                    )

        def extract_seeds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, chunk in batch_by_bytes(batch["text"], CACHE_BYTES):
                    if seed_batches := list(
                        iter_seed_batches(batch["key"][rows], Words.normalized(chunk))
                    ):
                        yield pa.concat_batches(seed_batches)

        limit_text_batches(texts.sparkSession)
        key_type = texts.schema["key"].dataType.simpleString()
        return texts.mapInArrow(
            extract_seeds, f"key {key_type}, start long, seed long, tokens array<long>"
        )
