"""Tokenization and term counting for documents with a space-separated ``text`` column."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.cluster import collect_if_small
from topicloom.functions.text import TermRule, split_words
from topicloom.kernels.terms import TermCounter
from topicloom.operators.lookup import Lookup, with_matches


@dataclass(frozen=True)
class Tokenizer:
    """Extracts terms: words that pass ``rule`` and are not stopwords.

    ``stopwords`` has a ``word`` column. Matching is case-sensitive, and Unicode is not normalized.
    """

    stopwords: DataFrame | None = None
    rule: TermRule = TermRule.CHARACTERS

    def with_is_term(self, words: DataFrame) -> DataFrame:
        """Add an ``is_term`` flag indicating whether the ``term`` column contains a valid term."""
        passes_rule = self.rule.accepts(F.col("term"))
        if self.stopwords is None:
            return words.withColumn("is_term", passes_rule)
        joined = words.join(
            self.stopwords.select("word").distinct(), F.expr("term = word"), "left"
        )
        return joined.withColumn("is_term", passes_rule & F.isnull("word")).drop("word")

    def only_terms(self, words: DataFrame) -> DataFrame:
        """Return the rows whose ``term`` passes the rule and is not a stopword."""
        candidates = words.filter(self.rule.accepts(F.col("term")))
        if self.stopwords is None:
            return candidates
        stopwords = self.stopwords.select(F.col("word").alias("term"))
        return candidates.join(stopwords, "term", "left_anti")

    def with_terms(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with a ``terms`` array, preserving order and duplicates."""
        words = F.filter(split_words(F.coalesce("text", F.lit(""))), self.rule.accepts)
        tokenized = documents.withColumn("words", words).drop("text")
        if self.stopwords is None:
            return tokenized.withColumnRenamed("words", "terms")
        if (stopwords := collect_if_small(self.stopwords)) is not None:
            # Build a single SQL expression to avoid one JVM call per stopword literal.
            literals = (
                f"string(x'{word.encode().hex()}')"
                for word in ["", *stopwords["word"].drop_null().to_pylist()]
            )
            terms = F.expr(
                f"filter(words, word -> word NOT IN ({', '.join(literals)}))"
            )
            return tokenized.withColumn("terms", terms).drop("words")
        matched_stopwords = F.coalesce(F.col("matches.word"), F.array())
        return (
            with_matches(tokenized, F.col("words"), self.stopwords.select("word"))
            .withColumn(
                "terms",
                F.filter(
                    "words", lambda word: ~F.array_contains(matched_stopwords, word)
                ),
            )
            .drop("words", "matches")
        )

    def count_terms(self, documents: DataFrame, *group_cols: str) -> DataFrame:
        """Return term frequencies as ``(term, term_count)``, optionally grouped by ``group_cols``."""
        # Aggregate before the stopword join so that frequent words do not become hot keys.
        words = documents.select(
            *group_cols, F.explode(split_words(F.col("text"))).alias("term")
        )
        return self.only_terms(
            words.groupBy(*group_cols, "term").agg(F.count("*").alias("term_count"))
        )

    def vectorizer(self, vocabulary: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that replaces ``text`` with ascending ``term_ids`` and their ``term_counts``.

        Words outside the ``(term_id, term)`` vocabulary are dropped, as are vocabulary entries that
        are no longer valid terms. A document with no remaining terms gets two empty arrays.
        """
        lookup = Lookup(
            self.only_terms(vocabulary).select("term", "term_id"),
            TermCounter,
            split_words,
            "vector",
            "term_ids array<int>, term_counts array<bigint>",
        )
        return (
            lambda documents: lookup(documents)
            .select("*", "vector.*")
            .drop("text", "vector")
        )
