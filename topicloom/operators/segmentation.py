"""Word segmentation for unspaced text, using a lexicon, a fitted or pretrained model, or custom code.

A segmenter takes a DataFrame and inserts spaces at the word boundaries of its ``text`` column.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint, share
from topicloom.kernels.words import (
    HAN,
    MinCostSplitter,
    MaxScoreSplitter,
    LongestMatchSplitter,
    PrefixFilter,
)
from topicloom.operators.lookup import Lookup

Segmenter = Callable[[DataFrame], DataFrame]

_HAN_WORD_PATTERN = rf"\A{HAN}{{2,}}\z"
_MAX_UNKNOWN_WORD_LENGTH = 4

# Cap the prefix filter at 32 MiB, regardless of the size of the word table.
_MAX_FILTER_ADDRESS_BITS = 28
_FILTER_BITS_PER_PREFIX = 32


def already_segmented(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged: a no-op segmenter for text that is already space-delimited."""
    return rows


def lexicon_segmenter(lexicon: DataFrame) -> Segmenter:
    """Build a segmenter that splits Han runs by forward maximum matching on the lexicon's ``word`` column.

    Unmatched Han characters become single-character tokens. Any other span without spaces is one token,
    so that cleaning cannot merge two Han words when it removes the punctuation between them.
    """
    words = lexicon.select("word").filter(F.col("word").rlike(_HAN_WORD_PATTERN))
    return Lookup(
        words, LongestMatchSplitter, CandidateWordFilter(words), "text", "string"
    )


def pretrained_segmenter(costs: DataFrame, unlisted_cost: int = 40_000) -> Segmenter:
    """Build a segmenter that finds the minimum-cost split of each Han run, given a ``(word, cost)`` table.

    Duplicate words take their lowest cost. Entries with a null cost or non-Han characters are
    ignored. An out-of-vocabulary character costs ``unlisted_cost``, and ties go to the split with
    the longer first word. Non-Han spans are not split, as in :func:`lexicon_segmenter`.
    """
    valid_costs = costs.filter(
        F.col("word").rlike(rf"\A{HAN}+\z") & F.col("cost").isNotNull()
    )
    words = checkpoint(valid_costs.groupBy("word").agg(F.min("cost").alias("cost")))
    return Lookup(
        words,
        partial(MinCostSplitter, unlisted_cost=unlisted_cost),
        CandidateWordFilter(words),
        "text",
        "string",
    )


def custom_segmenter(
    load_model: Callable[[], Callable[[list[str]], Sequence[str]]],
) -> Segmenter:
    """Build a segmenter from a user-supplied model.

    ``load_model`` runs once per task. It returns a function that maps a list of texts to the same
    texts with spaces between their words.
    """

    @F.arrow_udf("string")
    def segment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for texts in batches:
            segmented = list(model(texts.fill_null("").to_pylist()))
            yield pa.array(
                segmented,
                pa.string(),
                mask=texts.is_null().to_numpy(zero_copy_only=False),
            )

    return lambda rows: rows.withColumn("text", segment("text"))


@dataclass(frozen=True)
class WordModel:
    """Unigram word log-probabilities, with a character-level fallback for out-of-vocabulary words."""

    entries: DataFrame
    length_scores: tuple[float, ...]
    new_char_score: float

    def segmenter(self) -> Segmenter:
        """Build a segmenter that splits text into its most probable word sequence."""
        splitter_factory = partial(
            MaxScoreSplitter,
            length_scores=self.length_scores,
            new_char_score=self.new_char_score,
        )
        return Lookup(
            self.entries,
            splitter_factory,
            CandidateWordFilter(self.entries),
            "text",
            "string",
        )


def fit_word_model(documents: DataFrame) -> WordModel:
    """Fit a word segmentation model on space-delimited ``text``.

    The model stores every corpus word and scores other words character by character. Words seen once
    estimate the rate of unseen words of each length, and distinct words give the character frequencies.
    """
    word, frequency = F.col("word"), F.col("uses")
    word_counts = checkpoint(_count_words(documents))
    char_counts = (
        word_counts.select(F.explode(F.split("word", "")).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("spellings"))
    )
    lengths = range(1, _MAX_UNKNOWN_WORD_LENGTH + 1)
    total_tokens, total_chars, *singleton_counts = (
        (total or 0) + 1
        for total in word_counts.agg(
            F.sum(frequency),
            F.sum(F.length(word)),
            *[
                F.count_if((frequency == 1) & (F.length(word) == length))
                for length in lengths
            ],
        ).first()
    )
    entries = (
        word_counts.unionByName(char_counts, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.log(F.max(frequency) / total_tokens).alias("word_score"),
            F.log((F.max("spellings") + 1) / total_chars).alias("char_score"),
        )
    )
    length_scores = tuple(math.log(count / total_tokens) for count in singleton_counts)
    return WordModel(checkpoint(entries), length_scores, -math.log(total_chars))


def find_oov_words(documents: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return ``(word, uses)`` for multi-character Han words in segmented ``text`` that are not in the lexicon."""
    return (
        _count_words(documents)
        .filter(F.col("word").rlike(_HAN_WORD_PATTERN))
        .join(lexicon, "word", "left_anti")
    )


def _count_words(documents: DataFrame) -> DataFrame:
    words = documents.select(F.explode(F.split("text", " ")).alias("word")).filter(
        F.col("word") != ""
    )
    return words.groupBy("word").agg(F.count("*").alias("uses"))


class CandidateWordFilter:
    """Finds the substrings of a text that may match a ``word`` in a table too large to broadcast.

    Only these candidates, rather than all substrings, need to be joined to the table.
    """

    def __init__(self, words: DataFrame):
        self._words = words.select("word")

    def __call__(self, text: Column) -> Column:
        broadcast_filter = self._prefixes

        @F.arrow_udf("array<string>")
        def find_candidate_words(texts: pa.Array) -> pa.Array:
            return broadcast_filter.value(texts)

        return find_candidate_words(text)

    @cached_property
    def _prefixes(self) -> Broadcast[PrefixFilter]:
        prefix_count, max_length = self._words.agg(
            F.sum(F.length("word") + 1), F.max(F.length("word"))
        ).first()
        address_bits = min(
            (_FILTER_BITS_PER_PREFIX * (prefix_count or 1)).bit_length(),
            _MAX_FILTER_ADDRESS_BITS,
        )

        def compute_addresses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "address": PrefixFilter.addresses(
                            batch["word"].to_pylist(), address_bits
                        )
                    }
                )

        by_slot = self._words.mapInArrow(compute_addresses, "address bigint").groupBy(
            F.shiftright("address", 6)
        )
        slots, bits = (
            by_slot.agg(F.expr("bit_or(shiftleft(1L, int(address & 63)))"))
            .toArrow()
            .columns
        )
        prefix_filter = PrefixFilter(
            address_bits, max_length or 0, slots.to_numpy(), bits.to_numpy()
        )
        return share(self._words.sparkSession, prefix_filter)
