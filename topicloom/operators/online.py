"""Topic model training with online variational Bayes (Hoffman, Blei and Bach, 2010)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint
from topicloom.kernels.arrays import list_lengths, list_values, run_ids
from topicloom.kernels.sparse import SparseRows
from topicloom.kernels.variational import compute_term_factors, digamma, topic_masses
from topicloom.model import Parameters
from topicloom.operators.partial_sums import (
    PARTIAL_SCHEMA,
    PARTIAL_TYPES,
    sum_partials,
    to_partial_rows,
)
from topicloom.sources.checkpoints import CheckpointManager

# Iteration t updates the topics toward its mini-batch estimate with learning rate (offset + t) ** -decay.
_LEARNING_OFFSET = 64
_LEARNING_DECAY = 0.51


@dataclass(frozen=True)
class OnlineVariational:
    """Trains on the next ``batch_fraction`` of the documents in each iteration, reshuffling after each epoch.

    Documents are assigned to mini-batches by a hash of the seed, the epoch and their term counts, so the
    assignment is independent of input order and partitioning. Duplicates are spread evenly across an epoch.

    The topics are the only state kept between iterations. If ``checkpoint_folder`` is set, they are saved
    every ``checkpoint_interval`` iterations, and an interrupted run resumes from the checkpoint.
    """

    iterations: int
    doc_concentration: float
    topic_concentration: float
    batch_fraction: float
    seed: int
    checkpoint_interval: int = 10
    checkpoint_folder: str | None = None

    @property
    def settings(self) -> tuple:
        """The settings that must match for a run to resume from a checkpoint."""
        return (
            "online",
            self.doc_concentration,
            self.topic_concentration,
            self.batch_fraction,
            self.seed,
        )

    def fit(self, vectors: DataFrame, start: np.ndarray) -> np.ndarray:
        """Train on ``(term_ids, term_counts)`` rows and return the terms-by-topics pseudo-counts."""
        vectors = vectors.select("term_ids", "term_counts")
        checkpoints = CheckpointManager(
            self.checkpoint_folder, vectors, start, self.settings
        )
        completed_iterations, topics = checkpoints.resume(self.iterations)
        weights = (
            Parameters.from_arrow(topics.toArrow()).weights
            if completed_iterations
            else start.astype(float)
        )
        parameters = Parameters(
            weights, np.full(weights.shape[1], self.doc_concentration)
        )

        documents = deduplicate_with_counts(vectors)
        partition_count = documents.rdd.getNumPartitions()
        for schedule, batches in self.passes(documents, completed_iterations):
            batches.persist()
            try:
                for iteration, batch_id in schedule:
                    counts = _expected_counts(
                        batches.filter(f"batch = {batch_id}"),
                        partition_count,
                        parameters,
                    )
                    parameters = self._learn(parameters, counts, iteration)
                    if self.saves_after(iteration):
                        checkpoints.save(
                            parameters.to_table(vectors.sparkSession), iteration
                        )
            finally:
                batches.unpersist()
        return parameters.weights

    def passes(
        self, documents: DataFrame, completed_iterations: int
    ) -> Iterator[tuple[list[tuple[int, int]], DataFrame]]:
        """Yield the ``(iteration, batch_id)`` schedule and the mini-batch rows for each remaining epoch."""
        steps_per_epoch = math.ceil(1 / self.batch_fraction)
        for epoch, steps in groupby(
            range(completed_iterations, self.iterations),
            lambda step: step // steps_per_epoch,
        ):
            schedule = [(step + 1, step % steps_per_epoch) for step in steps]
            yield schedule, self._batches(
                documents, epoch, schedule[0][1], schedule[-1][1]
            )

    def saves_after(self, iteration: int) -> bool:
        return (
            bool(self.checkpoint_folder) and iteration % self.checkpoint_interval == 0
        )

    def _batches(
        self, documents: DataFrame, epoch: int, first_batch: int, last_batch: int
    ) -> DataFrame:
        """Return a range of an epoch's mini-batches, with each document's number of ``copies`` per ``batch``."""
        doc_hash = F.xxhash64(F.lit(self.seed), F.lit(epoch), "term_ids", "term_counts")
        candidates = documents.withColumn(
            "draw", F.shiftrightunsigned(doc_hash, 11) / float(1 << 53)
        )
        candidates = candidates.withColumn(
            "batch", F.explode(F.sequence(F.lit(first_batch), F.lit(last_batch)))
        )
        copy_start, copy_end = (
            F.ceil(
                (F.col("batch") + offset) * self.batch_fraction * F.col("copies")
                - F.col("draw")
            )
            for offset in (0, 1)
        )
        batches = candidates.select(
            "batch", "term_ids", "term_counts", (copy_end - copy_start).alias("copies")
        )
        # Sorting keeps each batch's rows contiguous, so scans of the cache can skip the other batches.
        return batches.filter(F.col("copies") > 0).sortWithinPartitions("batch")

    def _learn(
        self, parameters: Parameters, counts: np.ndarray, iteration: int
    ) -> Parameters:
        if not counts.any():
            return parameters
        target = self.topic_concentration + counts / self.batch_fraction
        rate = learning_rate(iteration)
        return parameters._replace(
            weights=(1 - rate) * parameters.weights + rate * target
        )


def learning_rate(iteration: int) -> float:
    return (_LEARNING_OFFSET + iteration) ** -_LEARNING_DECAY


def deduplicate_with_counts(vectors: DataFrame) -> DataFrame:
    """Deduplicate the vectors, recording each one's occurrence count in ``copies``."""
    return checkpoint(
        vectors.groupBy(vectors.columns).agg(F.count("*").alias("copies"))
    )


def add_expected_counts(
    term_ids: pa.Array,
    counts: pa.Array,
    copies: np.ndarray,
    factors: np.ndarray,
    alpha: np.ndarray,
    sums: np.ndarray,
) -> None:
    """Run the E-step on non-empty documents and add the expected term-topic counts to ``sums`` in place."""
    masses = topic_masses(term_ids, counts, factors, alpha)
    doc_indices = run_ids(list_lengths(term_ids))
    term_doc_matrix = SparseRows.of(
        list_values(term_ids), doc_indices, list_values(counts) * copies[doc_indices]
    )
    term_doc_matrix.add_shares(factors, np.exp(digamma(masses)), sums)


def update_parameters(parameters: Parameters, vectors: DataFrame) -> Parameters:
    """Update the model with new documents, decaying old evidence to keep the total mass constant.

    The update is proportional to the batch's token count, so a tiny batch cannot destabilize the topics.
    Weights decay toward the online training prior rather than 0, so a temporarily absent term can recover.
    """
    weights = parameters.weights
    vectors = vectors.selectExpr("term_ids", "term_counts", "1L AS copies")
    prior = np.minimum(weights, 1 / weights.shape[1])
    evidence = weights - prior
    updated_evidence = evidence + _expected_counts(
        vectors, vectors.rdd.getNumPartitions(), parameters
    )
    decay_factor = evidence.sum() / updated_evidence.sum() if evidence.any() else 1
    return parameters._replace(weights=prior + decay_factor * updated_evidence)


def _expected_counts(
    vectors: DataFrame, partition_count: int, parameters: Parameters
) -> np.ndarray:
    """Compute the expected term-topic counts, weighting each document by its ``copies``."""
    weights, alpha = parameters
    factors_bc = vectors.sparkSession.sparkContext.broadcast(
        compute_term_factors(weights)
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected = np.zeros_like(factors_bc.value)
        for batch in batches:
            batch = batch.filter(list_lengths(batch["term_ids"]) > 0)
            term_ids = batch["term_ids"]
            counts = batch["term_counts"]
            copies = batch["copies"].to_numpy()
            if len(term_ids):
                add_expected_counts(
                    term_ids, counts, copies, factors_bc.value, alpha, expected
                )
        yield pa.RecordBatch.from_pylist(
            to_partial_rows(expected.astype(np.float32)), pa.schema(PARTIAL_TYPES)
        )

    # Single precision halves the task output size, and its rounding error is far below the sampling error.
    partials = vectors.mapInArrow(aggregate_partition, PARTIAL_SCHEMA)
    try:
        return sum_partials(
            partials, partition_count, like=np.empty(weights.shape, np.float32)
        )
    finally:
        factors_bc.destroy()
