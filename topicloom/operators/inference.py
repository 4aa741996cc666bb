"""Inference of document topic mixtures under a fixed model."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint, share
from topicloom.functions.once import with_column_once
from topicloom.functions.text import split_words
from topicloom.kernels.arrays import from_matrix, list_sums, list_values
from topicloom.kernels.terms import TermCounter
from topicloom.kernels.variational import (
    compute_term_factors,
    log_likelihoods,
    probabilities,
    topic_masses,
)
from topicloom.model import AnyModel, PartitionedModel
from topicloom.operators.lookup import with_matches


class _InferenceModel(NamedTuple):
    """Model state needed on executors. Term ``probabilities`` are required only for log-likelihoods."""

    counter: TermCounter
    term_factors: np.ndarray
    alpha: np.ndarray
    probabilities: np.ndarray | None = None

    def known_terms(self, texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([self.counter.known_terms(texts)], ["terms"])

    def mixtures(self, texts: pa.Array) -> pa.Array:
        _, counts, mixtures = self._run(texts)
        return pa.StructArray.from_arrays(
            [list_sums(counts), from_matrix(mixtures)], ["known_tokens", "theta"]
        )

    def fit(self, texts: pa.Array) -> pa.Array:
        term_ids, counts, mixtures = self._run(texts)
        columns = [
            list_sums(counts),
            log_likelihoods(term_ids, counts, self.probabilities, mixtures),
        ]
        return pa.StructArray.from_arrays(columns, ["known_tokens", "log_likelihood"])

    def _run(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return the term ids, term counts and topic mixture of each text."""
        term_ids, counts = self.counter(texts).flatten()
        masses = topic_masses(term_ids, counts, self.term_factors, self.alpha)
        totals = masses.sum(axis=1, keepdims=True)
        return term_ids, counts, np.divide(masses, totals, out=masses, where=totals > 0)


_Step = Callable[[_InferenceModel, pa.Array], pa.Array]


class Scorer:
    """Scores the ``text`` of documents in one pass without a shuffle, so it also supports streaming.

    The model is validated and broadcast once. Inference is deterministic: identical term counts
    always produce identical weights. A text with no in-vocabulary terms gets an all-zero mixture.

    A partitioned model is not broadcast. Instead, each text is joined to the topic masses of its terms.
    """

    def __init__(self, model: AnyModel):
        self.model = model
        if isinstance(model, PartitionedModel):
            self.topic_count = len(model.alpha)
            self._entries = checkpoint(
                model.tokenizer.only_terms(model.terms),
                "term",
                "term_id",
                "topic_masses",
            )
        else:
            self._weights, alpha = model.parameters()
            self.topic_count = len(alpha)
            self._inference = _InferenceModel(
                TermCounter(model.countable_terms()),
                compute_term_factors(self._weights),
                alpha,
            )
            self._shared = share(model.spark, self._inference)

    def with_mixtures(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with ``known_tokens`` and ``theta``, the weights indexed by topic id."""
        return self._replace_text(
            documents,
            _InferenceModel.mixtures,
            "known_tokens bigint, theta array<double>",
        )

    def with_known_terms(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with its in-vocabulary ``terms``, preserving order and duplicates."""
        return self._replace_text(
            documents, _InferenceModel.known_terms, "terms array<string>"
        )

    def with_fit(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with ``known_tokens`` and their ``log_likelihood`` under the inferred mixture."""
        return self._replace_text(
            documents, _InferenceModel.fit, "known_tokens bigint, log_likelihood double"
        )

    def _replace_text(
        self, documents: DataFrame, score_fn: _Step, output_schema: str
    ) -> DataFrame:
        strategy = (
            self._by_join
            if isinstance(self.model, PartitionedModel)
            else self._by_broadcast
        )
        return (
            strategy(documents, score_fn, output_schema)
            .select("*", "score.*")
            .drop("text", "score")
        )

    def _by_broadcast(
        self, documents: DataFrame, score_fn: _Step, output_schema: str
    ) -> DataFrame:
        model_bc = self._shared
        if score_fn is _InferenceModel.fit:
            model_bc = share(
                self.model.spark,
                self._inference._replace(probabilities=probabilities(self._weights)),
            )

        @F.arrow_udf(output_schema)
        def score(texts: pa.Array) -> pa.Array:
            return score_fn(model_bc.value, texts)

        return with_column_once(documents, "score", score("text"))

    def _by_join(
        self, documents: DataFrame, score_fn: _Step, output_schema: str
    ) -> DataFrame:
        totals = np.array(self.model.totals)
        alpha = np.array(self.model.alpha)

        @F.arrow_udf(output_schema)
        def score(texts: pa.Array, matches: pa.Array) -> pa.Array:
            entries = pa.Table.from_struct_array(matches.flatten())
            entries = entries.take(
                np.unique(entries["term_id"].to_numpy(), return_index=True)[1]
            )
            counter = TermCounter(
                pa.table({"term": entries["term"], "term_id": np.arange(len(entries))})
            )
            masses = list_values(entries["topic_masses"]).reshape(-1, len(alpha))
            return score_fn(
                _InferenceModel(
                    counter,
                    compute_term_factors(masses, totals),
                    alpha,
                    probabilities(masses, totals),
                ),
                texts,
            )

        matched = with_matches(documents, split_words(F.col("text")), self._entries)
        return with_column_once(matched, "score", score("text", "matches")).drop(
            "matches"
        )
