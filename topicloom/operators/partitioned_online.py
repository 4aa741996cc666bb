"""Online variational Bayes for a topic matrix that is too large for a single machine.

The matrix is a table with one row per term. The mini-batches of each pass are packed once into blocks of
bounded size. Each iteration joins the blocks of one mini-batch to the weights of only the terms they use,
then merges their updates into the table with a grouped sum. Only per-topic totals are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint
from topicloom.functions.vectors import sum_vectors
from topicloom.kernels.arrays import (
    chunk_by_size,
    from_matrix,
    list_lengths,
    list_values,
    group_indices_by_value,
    to_lists,
    to_matrix,
)
from topicloom.kernels.variational import compute_term_factors
from topicloom.operators.online import (
    OnlineVariational,
    add_expected_counts,
    learning_rate,
    deduplicate_with_counts,
)
from topicloom.sources.checkpoints import CheckpointManager

# Approximate limit on the weights fetched per block. A block may exceed it by one document.
_BLOCK_WEIGHTS = 1 << 22

# A block's documents are concatenated. ``places`` holds each term's index into the block's sorted ``terms``.
_BLOCK_COLUMNS = ("terms", "lengths", "places", "counts", "copies")


def fit_partitioned_online(
    method: OnlineVariational, vectors: DataFrame, start: DataFrame
) -> DataFrame:
    """Run the equivalent of ``method.fit``, up to rounding, with weights as ``(term_id, topic_masses)`` tables."""
    vectors = vectors.select("term_ids", "term_counts")
    start = checkpoint(start, "term_id", "topic_masses")
    topic_count = start.agg(F.max(F.size("topic_masses"))).first()[0]
    checkpoints = CheckpointManager(
        method.checkpoint_folder, vectors, start, ("partitioned", *method.settings)
    )
    completed_iterations, saved_weights = checkpoints.resume(method.iterations)
    weights = saved_weights if completed_iterations else start

    for schedule, batches in method.passes(
        deduplicate_with_counts(vectors), completed_iterations
    ):
        blocks = checkpoints.hold(_pack_documents(batches, topic_count), "pass")
        nonempty_batches = {
            batch for (batch,) in blocks.select("batch").distinct().collect()
        }
        for iteration, batch in schedule:
            if batch in nonempty_batches:
                weights = _learn(
                    method,
                    weights,
                    blocks.filter(F.col("batch") == batch),
                    topic_count,
                    iteration,
                )
            if method.saves_after(iteration):
                weights = checkpoints.save(weights, iteration)
            elif batch in nonempty_batches:
                weights = checkpoints.hold(weights)
    return weights


def _pack_documents(batches: DataFrame, topic_count: int) -> DataFrame:
    """Pack non-empty documents into blocks by ``batch``. Materialize the result to keep the random block ids stable."""
    max_entries = max(_BLOCK_WEIGHTS // topic_count, 1)

    def pack_blocks(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            for batch, row_indices in group_indices_by_value(
                record_batch["batch"].to_numpy()
            ):
                documents = record_batch.take(row_indices)
                for chunk in chunk_by_size(
                    list_lengths(documents["term_ids"]), max_entries
                ):
                    yield pa.record_batch(
                        {
                            "batch": pa.array([batch], pa.int32()),
                            **_encode_block(documents[chunk]),
                        }
                    )

    schema = ", ".join(
        ["batch int", *(f"{name} array<bigint>" for name in _BLOCK_COLUMNS)]
    )
    blocks = batches.filter(F.size("term_ids") > 0).mapInArrow(pack_blocks, schema)
    return blocks.withColumn("block", F.expr("uuid()"))


def _encode_block(documents: pa.RecordBatch) -> dict[str, pa.Array]:
    term_ids = documents["term_ids"]
    counts = documents["term_counts"]
    terms, term_indices = np.unique(list_values(term_ids), return_inverse=True)
    arrays = (
        terms,
        list_lengths(term_ids),
        term_indices,
        list_values(counts),
        documents["copies"].to_numpy(),
    )
    return {
        name: from_matrix(values.astype(np.int64)[None])
        for name, values in zip(_BLOCK_COLUMNS, arrays)
    }


def _learn(
    method: OnlineVariational,
    weights: DataFrame,
    blocks: DataFrame,
    topic_count: int,
    iteration: int,
) -> DataFrame:
    """Update each term's topic masses toward the estimate from one mini-batch."""
    mass_sum = sum_vectors("topic_masses", topic_count).alias("topic_masses")
    rate = learning_rate(iteration)
    totals = np.array(weights.agg(mass_sum).first()[0])
    alpha = np.full(topic_count, method.doc_concentration)
    scale = rate / method.batch_fraction

    def compute_block_update(block: pa.Table, block_weights: pa.Table) -> pa.Table:
        terms, lengths, term_indices, counts, copies = (
            list_values(block[name]) for name in _BLOCK_COLUMNS
        )
        factors = compute_term_factors(
            to_matrix(block_weights.sort_by("term_id")["topic_masses"]), totals
        )
        expected_counts = np.zeros_like(factors)
        add_expected_counts(
            to_lists(lengths, term_indices),
            to_lists(lengths, counts),
            copies,
            factors,
            alpha,
            expected_counts,
        )
        return pa.table(
            {
                "term_id": terms.astype(np.int32),
                "topic_masses": from_matrix(scale * expected_counts),
            }
        )

    block_terms = blocks.select(
        F.col("block").alias("asking"),
        F.explode(F.col("terms").cast("array<int>")).alias("term_id"),
    )
    by_block = blocks.groupBy("block").cogroup(
        block_terms.join(weights.hint("merge"), "term_id").groupBy("asking")
    )
    updates = by_block.applyInArrow(
        compute_block_update, "term_id int, topic_masses array<double>"
    )
    decayed_masses = F.transform(
        "topic_masses",
        lambda mass: (1 - rate) * mass + rate * method.topic_concentration,
    )
    return (
        weights.withColumn("topic_masses", decayed_masses)
        .unionByName(updates)
        .groupBy("term_id")
        .agg(mass_sum)
    )
