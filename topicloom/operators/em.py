"""Fit topics by expectation-maximization (EM), with resumable checkpoints.

The counts are stored once. Each iteration broadcasts the topics and produces a state DataFrame holding
each block's document-topic masses. The last block in each bucket also holds the partial sums for the next
topic weights. Together with the counts, this state is a complete checkpoint.

Only the partial sums are collected in each iteration. Document masses stay cached, co-partitioned with the counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.kernels.sparse import CountBlock
from topicloom.operators.count_buckets import (
    MASS_SCHEMA,
    VECTOR_COLUMNS,
    CountBuckets,
    map_blocks,
    sum_log_likelihoods,
)
from topicloom.operators.partial_sums import (
    PARTIAL_SCHEMA,
    sum_partials,
    to_partial_rows,
)
from topicloom.sources.checkpoints import CheckpointManager

_STATE_SCHEMA = f"{MASS_SCHEMA}, partials array<struct<{PARTIAL_SCHEMA}>>"


class FitResult(NamedTuple):
    """Terms-by-topics masses, the corpus log-likelihood after each iteration, and optional document mixtures."""

    weights: np.ndarray | DataFrame
    log_likelihoods: tuple[float, ...] = ()
    mixtures: DataFrame | None = None


@dataclass(frozen=True)
class ExpectationMaximization:
    """Maximum a posteriori training. Both concentrations must be greater than 1.

    If ``checkpoint_folder`` is set, the state is saved there every ``checkpoint_interval`` iterations, and
    an interrupted run resumes from the latest checkpoint.
    """

    iterations: int
    doc_concentration: float
    topic_concentration: float
    checkpoint_interval: int = 10
    checkpoint_folder: str | None = None

    def fit(
        self,
        vectors: DataFrame,
        start: np.ndarray,
        keep_mixtures: bool = False,
        packed: CountBuckets | None = None,
    ) -> FitResult:
        """Fit terms-by-topics masses to ``(term_ids, term_counts)`` rows, using the dtype of ``start``.

        If ``keep_mixtures`` is set, also return each row's passthrough columns, ``known_tokens`` and
        topic proportions ``theta``. Runs without a ``checkpoint_folder`` can share one ``packed`` copy
        of the vectors.
        """
        spark = vectors.sparkSession
        vectors = vectors if keep_mixtures else vectors.select(VECTOR_COLUMNS)
        settings = "em", self.doc_concentration, self.topic_concentration, _STATE_SCHEMA
        checkpoints = CheckpointManager(
            self.checkpoint_folder, vectors, start, settings
        )
        with (
            packed.borrow() if packed else CountBuckets(vectors, checkpoints)
        ) as buckets:

            def aggregate_weights(state: DataFrame) -> np.ndarray:
                return sum_partials(
                    state.select(F.inline("partials")), buckets.tasks, like=start
                )

            def prepare_inputs(
                state: DataFrame | None, weights: np.ndarray
            ) -> tuple[DataFrame, Broadcast, float]:
                blocks = buckets.with_masses(state and state.drop("partials"))
                return (
                    blocks,
                    buckets.share(self._term_factors(weights)),
                    self.doc_concentration - 1,
                )

            completed, state = buckets.resume(self.iterations)
            weights = aggregate_weights(state) if completed else start
            for iteration in range(completed + 1, self.iterations + 1):
                next_state = buckets.cache(_iterate(*prepare_inputs(state, weights)))
                weights, should_save = aggregate_weights(next_state), self.saves_after(
                    iteration
                )
                # The partial sums are only read again when resuming from a checkpoint.
                retained_state = (
                    next_state if should_save else next_state.drop("partials")
                )
                state = buckets.advance(
                    retained_state,
                    iteration,
                    should_save,
                    is_last=iteration == self.iterations,
                )

            log_likelihoods = sum_log_likelihoods(
                _compute_log_likelihoods(*prepare_inputs(state, weights))
            )
            mixtures = (
                buckets.mixtures(buckets.lasting(state), start.dtype, start.shape[1])
                if keep_mixtures
                else None
            )
        return FitResult(weights, log_likelihoods, mixtures)

    def saves_after(self, iteration: int) -> bool:
        return (
            self.checkpoint_folder is not None
            and iteration % self.checkpoint_interval == 0
        )

    def _term_factors(self, weights: np.ndarray) -> np.ndarray:
        smoothing = self.topic_concentration - 1
        totals = weights.sum(axis=0, dtype=float) + smoothing * len(weights)
        return (weights + smoothing) / totals.astype(weights.dtype)


def _iterate(blocks: DataFrame, shared: Broadcast, doc_smoothing: float) -> DataFrame:
    """Run one E-step, distributing each term count across the topics, and return the next state."""

    def update_bucket(rows: Iterator[dict]) -> Iterator[dict]:
        term_masses = np.zeros_like(factors := shared.value)
        for row in rows:
            block = CountBlock.from_bytes(row["counts"])
            doc_masses, block_term_masses, log_likelihood = block.divide(
                row.get("masses"), doc_smoothing, factors[block.terms]
            )
            term_masses[block.terms] += block_term_masses
            partials = to_partial_rows(term_masses) if row["following"] is None else []
            yield {
                "masses": doc_masses.tobytes(),
                "fits": [*row.get("fits", []), log_likelihood],
                "partials": partials,
            }

    return map_blocks(blocks, update_bucket, _STATE_SCHEMA)


def _compute_log_likelihoods(
    blocks: DataFrame, shared: Broadcast, doc_smoothing: float
) -> DataFrame:
    """Append the log-likelihood after the final iteration to each block's ``fits``."""

    def evaluate_bucket(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            block = CountBlock.from_bytes(row["counts"])
            log_likelihood = block.log_likelihood(
                row["masses"], doc_smoothing, shared.value[block.terms]
            )
            yield {"fits": [*row["fits"], log_likelihood]}

    return map_blocks(blocks, evaluate_bucket, "fits array<double>")
