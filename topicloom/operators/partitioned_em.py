"""Expectation-maximization for a topic matrix that is too large for a single machine.

Terms used by only one block of documents stay local to that block. For shared terms, each bucket of blocks
pre-aggregates its topic masses and sends the partial sums as messages to the shards that own those terms.
Each shard sums its messages and replies to each with the updated masses of the same terms. A term is thus
shuffled once per bucket, however many documents use it. Only per-topic totals are collected to the driver.
"""

from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint
from topicloom.functions.vectors import sum_vectors
from topicloom.kernels.arrays import from_matrix, group_indices_by_value, to_matrix
from topicloom.kernels.sparse import CountBlock
from topicloom.operators.count_buckets import (
    MASS_SCHEMA,
    VECTOR_COLUMNS,
    CountBuckets,
    map_blocks,
    iter_batch_rows,
    sum_log_likelihoods,
)
from topicloom.operators.em import ExpectationMaximization, FitResult
from topicloom.sources.checkpoints import CheckpointManager

# Serialized term ids and their matrix of topic masses.
_MESSAGE_SCHEMA = "terms binary, sums binary"

# ``own`` holds a block's local terms. A bucket's last block also holds its outgoing messages (``sent``) and topic ``totals``.
_STATE_SCHEMA = f"{MASS_SCHEMA}, own array<struct<{_MESSAGE_SCHEMA}>>, sent array<struct<shard int, {_MESSAGE_SCHEMA}>>, totals array<double>"


def fit_partitioned(
    method: ExpectationMaximization,
    vectors: DataFrame,
    start: DataFrame,
    keep_mixtures: bool = False,
    packed: CountBuckets | None = None,
) -> FitResult:
    """Run the equivalent of ``method.fit`` in double precision, with weights as ``(term_id, topic_masses)`` tables."""
    vectors, start = (
        vectors if keep_mixtures else vectors.select(VECTOR_COLUMNS)
    ), checkpoint(start, "term_id", "topic_masses")
    term_count, topic_count = start.agg(
        F.count("*"), F.max(F.size("topic_masses"))
    ).first()
    mass_sum = sum_vectors("topic_masses", topic_count).alias("topic_masses")
    doc_smoothing = method.doc_concentration - 1
    term_smoothing = method.topic_concentration - 1
    settings = "partitioned em", doc_smoothing, term_smoothing, _STATE_SCHEMA
    checkpoints = CheckpointManager(method.checkpoint_folder, vectors, start, settings)

    with packed.borrow() if packed else CountBuckets(vectors, checkpoints) as buckets:

        def compute_next_state(
            state: DataFrame | None, totals: np.ndarray
        ) -> DataFrame:
            blocks = (
                _build_initial_inputs(buckets, start)
                if state is None
                else _build_next_inputs(buckets, state, topic_count)
            )
            return _iterate(
                blocks,
                buckets.tasks,
                totals + term_smoothing * term_count,
                doc_smoothing,
                term_smoothing,
            )

        completed_iterations, state = buckets.resume(method.iterations)
        totals = (
            _sum_topic_totals(state)
            if completed_iterations
            else np.array(start.agg(mass_sum).first()[0])
        )
        for iteration in range(completed_iterations + 1, method.iterations + 1):
            state = buckets.cache(compute_next_state(state, totals))
            totals = _sum_topic_totals(state)
            state = buckets.advance(state, iteration, method.saves_after(iteration))
        log_likelihoods, state = sum_log_likelihoods(
            compute_next_state(state, totals)
        ), buckets.lasting(state)

    zero_masses = start.select(
        "term_id", F.array_repeat(F.lit(0.0), topic_count).alias("topic_masses")
    )
    weights = (
        _extract_term_masses(state, topic_count)
        .union(zero_masses)
        .groupBy("term_id")
        .agg(mass_sum)
    )
    mixtures = (
        buckets.mixtures(state, np.dtype(float), topic_count) if keep_mixtures else None
    )
    return FitResult(weights, log_likelihoods, mixtures)


def _build_initial_inputs(buckets: CountBuckets, start: DataFrame) -> DataFrame:
    """Join the initial masses: local terms (``own``) to each block, shared terms (``common``) to each bucket's first block."""

    def encode_terms(terms: pa.Table) -> pa.Table:
        message = _encode_message(
            terms["term_id"].to_numpy(), to_matrix(terms["topic_masses"])
        )
        return pa.Table.from_pylist([{"block": terms["block"][0], **message}])

    bucket_ids = F.collect_set(F.col("block") % buckets.tasks).alias("buckets")
    term_usage = (
        buckets.terms()
        .groupBy("term_id")
        .agg(F.min("block").alias("block"), F.count("*").alias("blocks"), bucket_ids)
    )
    used_terms = checkpoint(term_usage.join(start.hint("merge"), "term_id"))
    local_messages, shared_messages = (
        df.select("block", "term_id", "topic_masses")
        .groupBy("block")
        .applyInArrow(encode_terms, f"block int, {_MESSAGE_SCHEMA}")
        for df in (
            used_terms.filter("blocks = 1"),
            used_terms.filter("blocks > 1").withColumn("block", F.explode("buckets")),
        )
    )
    return _join_messages(
        buckets,
        shared_messages,
        _join_messages(buckets, local_messages, buckets.with_masses(None), "own"),
        "common",
    )


def _build_next_inputs(
    buckets: CountBuckets, state: DataFrame, topic_count: int
) -> DataFrame:
    """Join each block to its state row, and attach the shards' replies to the first block of each bucket."""

    def reduce_shard(shard_rows: Iterator[Row]) -> Iterator[tuple[int, bytes, bytes]]:
        terms, masses = _sum_messages(
            messages := sorted(shard_rows, key=itemgetter("block")), topic_count
        )
        for message in messages:
            yield message["block"], message["terms"], masses[
                np.searchsorted(terms, _decode_term_ids(message))
            ].tobytes()

    sent_messages = state.select(
        (F.col("block") % buckets.tasks).alias("block"), F.inline("sent")
    )
    # The RDD hides this second use of the state from the query plan, which would otherwise double every iteration.
    shards = sent_messages.repartitionById(buckets.tasks, "shard").rdd
    replies = state.sparkSession.createDataFrame(
        shards.mapPartitions(reduce_shard), f"block int, {_MESSAGE_SCHEMA}"
    )
    return _join_messages(
        buckets, replies, buckets.with_masses(state.drop("sent", "totals")), "common"
    )


def _join_messages(
    buckets: CountBuckets, messages: DataFrame, blocks: DataFrame, output_col: str
) -> DataFrame:
    """Add an array column of the messages addressed to each block, at most one per shard."""
    messages_by_block = (
        buckets.dealt(messages)
        .groupBy("block")
        .agg(F.collect_list(F.struct("terms", "sums")).alias(output_col))
    )
    return blocks.join(messages_by_block.hint("shuffle_hash"), "block", "left")


def _iterate(
    blocks: DataFrame,
    shard_count: int,
    totals: np.ndarray,
    doc_smoothing: float,
    term_smoothing: float,
) -> DataFrame:
    """Run one EM iteration, allocating each term count across topics, and return the next state."""

    def update_blocks(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            if not row["place"]:
                shared_terms, shared_masses = _sum_messages(
                    row.pop("common") or [], len(totals)
                )
                partial_sums, bucket_totals = np.zeros_like(
                    shared_masses
                ), np.zeros_like(totals)
            block = CountBlock.from_bytes(row["counts"])
            is_last = row["following"] is None
            local_terms, local_masses = _sum_messages(row["own"] or [], len(totals))
            is_local = np.isin(block.terms, local_terms)
            masses = np.empty((len(block.terms), len(totals)))
            shared_indices = np.searchsorted(shared_terms, block.terms[~is_local])
            masses[is_local], masses[~is_local] = (
                local_masses,
                shared_masses[shared_indices],
            )
            factors = (masses + term_smoothing) / totals
            doc_masses, term_masses, log_likelihood = block.divide(
                row.get("masses"), doc_smoothing, factors
            )
            partial_sums[shared_indices] += term_masses[~is_local]
            bucket_totals += term_masses.sum(axis=0)
            by_shard = (
                group_indices_by_value(shared_terms % shard_count) if is_last else []
            )
            yield {
                "masses": doc_masses.tobytes(),
                "fits": [*row.get("fits", []), log_likelihood],
                "own": [_encode_message(local_terms, term_masses[is_local])],
                "sent": [
                    {
                        "shard": shard,
                        **_encode_message(shared_terms[indices], partial_sums[indices]),
                    }
                    for shard, indices in by_shard
                ],
                "totals": bucket_totals.tolist() if is_last else None,
            }

    return map_blocks(blocks, update_blocks, _STATE_SCHEMA)


def _sum_topic_totals(state: DataFrame) -> np.ndarray:
    return to_matrix(state.select("totals").dropna().toArrow()["totals"]).sum(axis=0)


def _extract_term_masses(state: DataFrame, topic_count: int) -> DataFrame:
    """Return a ``(term_id, topic_masses)`` row for each term of each message in the state."""

    def decode_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for message in iter_batch_rows(batches):
            terms, masses = _sum_messages([message], topic_count)
            yield pa.record_batch(
                {"term_id": terms, "topic_masses": from_matrix(masses)}
            )

    messages = state.select(F.inline("own")).union(
        state.select(F.inline("sent")).drop("shard")
    )
    return messages.mapInArrow(
        decode_messages, "term_id int, topic_masses array<double>"
    )


def _encode_message(terms: np.ndarray, masses: np.ndarray) -> dict:
    return {
        "terms": terms.tobytes(),
        "sums": masses.astype(float, copy=False).tobytes(),
    }


def _decode_term_ids(parcel: dict | Row) -> np.ndarray:
    return np.frombuffer(parcel["terms"], np.int32)


def _sum_messages(
    messages: list[dict | Row], topic_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct term ids in the messages and the summed masses of each term."""
    terms = np.unique(
        np.concatenate([np.empty(0, np.int32), *map(_decode_term_ids, messages)])
    )
    masses = np.zeros((len(terms), topic_count))
    for message in messages:
        masses[np.searchsorted(terms, _decode_term_ids(message))] += np.frombuffer(
            message["sums"]
        ).reshape(-1, topic_count)
    return terms, masses
