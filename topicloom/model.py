"""Topic models bundled with the vocabulary and settings needed to preprocess new text as in training."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.vectors import sum_vectors
from topicloom.kernels.arrays import from_matrix, to_matrix
from topicloom.kernels.words import HAN
from topicloom.limits import MODEL_TERMS, MODEL_WEIGHTS
from topicloom.operators.terms import Tokenizer

TOPICS_SCHEMA = "topic_id bigint, alpha double, weights array<double>"


class Parameters(NamedTuple):
    """A terms-by-topics matrix of pseudo-counts and the document-topic prior."""

    weights: np.ndarray
    alpha: np.ndarray

    @classmethod
    def from_arrow(cls, topics: pa.Table) -> "Parameters":
        topics = topics.sort_by("topic_id")
        return cls(to_matrix(topics["weights"]).T.copy(), topics["alpha"].to_numpy())

    def to_table(self, spark: SparkSession) -> DataFrame:
        columns = {
            "topic_id": np.arange(len(self.alpha)),
            "alpha": self.alpha,
            "weights": from_matrix(self.weights.T),
        }
        return spark.createDataFrame(pa.table(columns), TOPICS_SCHEMA)


@dataclass(frozen=True)
class TopicModel:
    """A topic model stored as ``topics`` rows ``(topic_id, alpha, weights)`` and ``vocabulary`` rows ``(term_id, term)``.

    Weights are indexed by term id and are only valid for this vocabulary, so the two are always
    passed together.
    """

    topics: DataFrame
    vocabulary: DataFrame
    tokenizer: Tokenizer = Tokenizer()
    keep_letters: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.topics.sparkSession

    @cached_property
    def _terms(self) -> pa.Table:
        """Collect and validate the vocabulary, enforcing the size limit."""
        flagged_df = self.tokenizer.with_is_term(
            self.vocabulary.select("term_id", "term")
        )
        terms = flagged_df.limit(MODEL_TERMS.of(self.spark) + 1).toArrow()
        check_model_size(self.spark, 1, len(terms))
        if not len(terms):
            raise ValueError("the vocabulary is empty")
        has_contiguous_ids = np.array_equal(
            np.sort(terms["term_id"].to_numpy()), np.arange(len(terms))
        )
        if not has_contiguous_ids or len(terms["term"].unique()) != len(terms):
            raise ValueError("terms and ids must pair one to one without gaps")
        return terms

    def countable_terms(self) -> pa.Table:
        """Collect the vocabulary entries that are valid terms under the current tokenizer settings."""
        return self._terms.filter(self._terms["is_term"])

    @cached_property
    def needs_segmenter(self) -> bool:
        """Whether most terms are Han words, which are not whitespace-delimited in raw text."""
        return pc.mean(pc.match_substring_regex(self._terms["term"], HAN)).as_py() > 0.5

    def parameters(self) -> Parameters:
        """Collect the topic parameters and validate them against the vocabulary and the size limit."""
        term_count = len(self._terms)
        weights_or_null = F.when(F.size("weights") == term_count, F.col("weights"))
        topics = (
            self.topics.select("topic_id", "alpha", weights_or_null.alias("weights"))
            .limit(MODEL_WEIGHTS.of(self.spark) // term_count + 1)
            .toArrow()
        )
        check_model_size(self.spark, len(topics), term_count)
        if topics["weights"].null_count:
            raise ValueError(
                f"the topics do not match the vocabulary's size of {term_count} terms"
            )
        if not len(topics) or sorted(topics["topic_id"].to_pylist()) != list(
            range(len(topics))
        ):
            raise ValueError("topic ids must run from 0 without gaps")
        weights, alpha = Parameters.from_arrow(topics)
        if not (
            np.isfinite(weights).all() and (weights >= 0).all() and (alpha > 0).all()
        ):
            raise ValueError(
                "topic weights must be finite and not negative, and priors positive"
            )
        return Parameters(weights, alpha)

    def with_parameters(self, parameters: Parameters) -> "TopicModel":
        """Return a copy with new topic parameters and the same vocabulary and preprocessing settings."""
        return replace(self, topics=parameters.to_table(self.spark))


@dataclass(frozen=True)
class PartitionedModel:
    """A distributed topic model of any size. ``terms`` holds ``(term_id, term, topic_masses)``.

    Supports describing, publishing, saving, further training and scoring without collecting ``terms``.
    """

    terms: DataFrame
    alpha: tuple[float, ...]
    tokenizer: Tokenizer = Tokenizer()
    keep_letters: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.terms.sparkSession

    @property
    def vocabulary(self) -> DataFrame:
        return self.terms.select("term_id", "term")

    @cached_property
    def totals(self) -> list[float]:
        """The total mass of each topic, summed over all terms."""
        return self.terms.agg(sum_vectors("topic_masses", len(self.alpha))).first()[0]

    @cached_property
    def needs_segmenter(self) -> bool:
        """Whether most terms are Han words, which are not whitespace-delimited in raw text."""
        return self.terms.agg(
            2 * F.count_if(F.col("term").rlike(HAN)) > F.count("*")
        ).first()[0]

    def gathered(self) -> TopicModel:
        """Collect into a model with one row per topic, for jobs that broadcast it. It must fit the size limits."""
        check_model_size(self.spark, len(self.alpha), self.terms.count())
        masses = (
            self.terms.select("term_id", "topic_masses")
            .toArrow()
            .sort_by("term_id")["topic_masses"]
        )
        topics = Parameters(to_matrix(masses), np.array(self.alpha)).to_table(
            self.spark
        )
        return TopicModel(topics, self.vocabulary, self.tokenizer, self.keep_letters)


AnyModel = TopicModel | PartitionedModel


def is_broadcastable(spark: SparkSession, topic_count: int, term_count: int) -> bool:
    """Return whether a topic matrix is within the broadcast size limits."""
    return term_count <= MODEL_TERMS.of(
        spark
    ) and topic_count * term_count <= MODEL_WEIGHTS.of(spark)


def check_model_size(spark: SparkSession, topic_count: int, term_count: int) -> None:
    """Raise ``ValueError`` if a topic matrix is too large to broadcast."""
    for limit, size in (
        (MODEL_TERMS, term_count),
        (MODEL_WEIGHTS, topic_count * term_count),
    ):
        if size > limit.of(spark):
            raise ValueError(
                f"the model exceeds {limit.key}; use fewer terms or raise that setting"
            )
