"""Corpus storage for expectation-maximization: immutable, bucketed blocks of term counts."""

from collections.abc import Callable, Iterator
from copy import copy
from functools import cached_property
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, StructType

from topicloom.cluster import checkpoint, bind_to_session, clone_session
from topicloom.kernels.arrays import from_matrix, list_sums
from topicloom.kernels.sparse import CountBlock, iter_count_blocks
from topicloom.sources.checkpoints import CheckpointManager

VECTOR_COLUMNS = ["term_ids", "term_counts"]

# Per-block training state: document-topic masses and the log-likelihood before each iteration.
MASS_SCHEMA = "masses binary, fits array<double>"

_STORED_SCHEMA = (
    "source bigint, place bigint, counts binary, keys binary, is_last boolean"
)

# Maximum number of iterations to recompute when a partition of the cached state is lost.
_MAX_LINEAGE = 10

# AQE plans hide a checkpoint's partitioning and double in size with each cached DataFrame they build on.
_ITERATION_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.maxSinglePartitionBytes": "1p",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


class CountBuckets:
    """Count vectors packed into numbered blocks and partitioned evenly across ``tasks`` buckets.

    The training state has one row per block, holding the values that change between iterations. It is
    cached and co-partitioned with the counts, so the two join without a shuffle. Exiting the context
    unpersists both. Without ``checkpoints``, state cannot be saved for a later run.
    """

    def __init__(
        self, vectors: DataFrame, checkpoints: CheckpointManager | None = None
    ):
        packed_df = vectors.mapInArrow(_pack_blocks, _STORED_SCHEMA)
        checkpointed_df = (
            checkpoints.keep("counts", packed_df)
            if checkpoints
            else checkpoint(packed_df)
        )
        self.tasks = (checkpointed_df.agg(F.max("source")).first()[0] or 0) + 1
        self._stored = checkpointed_df.withColumn(
            "block", (F.col("source") + F.col("place") * self.tasks).cast("int")
        )
        self._key_fields = vectors.drop(*VECTOR_COLUMNS).schema.fields
        next_block_id = F.when(~F.col("is_last"), F.col("block") + self.tasks)
        self.counts = self._stored.select(
            "block", "place", next_block_id.alias("following"), "counts"
        )
        settings = _ITERATION_SETTINGS | {
            "spark.sql.shuffle.partitions": str(self.tasks)
        }
        self._checkpoints = checkpoints
        self._session = clone_session(vectors.sparkSession, settings)
        self._lineage: list[DataFrame] = []
        self._broadcasts: list[Broadcast] = []
        self._owns_counts = True

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._forget_lineage()
        if self._owns_counts and "_cached" in vars(self):
            self._cached.unpersist()

    @cached_property
    def _cached(self) -> DataFrame:
        return self.dealt(self.counts).sortWithinPartitions("block").persist()

    def borrow(self) -> Self:
        """Return a copy for another run that shares the cached counts and releases only its own state."""
        clone = copy(self)
        clone._cached, clone._owns_counts = self._cached, False
        clone._lineage, clone._broadcasts = [], []
        return clone

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition rows into buckets by ``block``."""
        rows = (
            rows
            if rows.sparkSession is self._session
            else bind_to_session(rows, self._session)
        )
        return rows.repartitionById(self.tasks, "block")

    def with_masses(self, state: DataFrame | None) -> DataFrame:
        """Join each block's ``counts`` to the co-partitioned ``state``, if any, without a shuffle."""
        return (
            self._cached
            if state is None
            else self._cached.join(state.hint("shuffle_hash"), "block")
        )

    def share(self, value: np.ndarray) -> Broadcast:
        """Broadcast a value and retain it while it may be needed to recompute a lost state partition."""
        self._broadcasts.append(self._session.sparkContext.broadcast(value))
        return self._broadcasts[-1]

    def resume(self, iterations: int) -> tuple[int, DataFrame | None]:
        """Return the number of completed iterations and the checkpointed state after them, if any."""
        completed, saved_state = (
            self._checkpoints.resume(iterations) if self._checkpoints else (0, None)
        )
        return completed, self.cache(self.dealt(saved_state)) if completed else None

    def cache(self, state: DataFrame) -> DataFrame:
        """Persist the next state on the executors. It is materialized on first read."""
        self._lineage.append(state.persist())
        return state

    def advance(
        self, state: DataFrame, iteration: int, should_save: bool, is_last: bool = False
    ) -> DataFrame:
        """Replace the previous state with ``state``, which must already be cached and materialized.

        The state is also checkpointed periodically to truncate the lineage of later states.
        """
        for previous_state in self._lineage[-2:-1]:
            previous_state.unpersist()
        if not should_save and (is_last or len(self._lineage) < _MAX_LINEAGE):
            return state
        checkpointed_df = (
            self._checkpoints.save(state, iteration)
            if should_save
            else checkpoint(state)
        )
        self._forget_lineage()
        return self.dealt(checkpointed_df) if should_save else checkpointed_df

    def lasting(self, state: DataFrame) -> DataFrame:
        """Checkpoint the final state so that it remains usable after the context exits."""
        return bind_to_session(checkpoint(state), self.counts.sparkSession)

    def _forget_lineage(self) -> None:
        while self._lineage:
            self._lineage.pop().unpersist()
        while self._broadcasts:
            self._broadcasts.pop().destroy()

    def terms(self) -> DataFrame:
        """Return a ``(block, term_id)`` row for each term that occurs in a block."""

        def list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in iter_batch_rows(batches):
                terms = CountBlock.from_bytes(row["counts"]).terms
                yield pa.record_batch(
                    {"block": np.full_like(terms, row["block"]), "term_id": terms}
                )

        return self.counts.mapInArrow(list_terms, "block int, term_id int")

    def mixtures(
        self, state: DataFrame, dtype: np.dtype, topic_count: int
    ) -> DataFrame:
        """Return each document's passthrough columns, ``known_tokens`` and topic proportions ``theta``."""

        def unpack_mixtures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in iter_batch_rows(batches):
                (documents,) = pa.ipc.open_stream(row["keys"])
                masses = (
                    np.frombuffer(row["masses"], dtype)
                    .reshape(-1, topic_count)
                    .astype(float)
                )
                theta = np.zeros((len(documents), topic_count))
                theta[documents["known_tokens"].to_numpy() > 0] = masses / masses.sum(
                    axis=1, keepdims=True
                )
                yield documents.append_column("theta", from_matrix(theta))

        schema = (
            StructType(list(self._key_fields))
            .add("known_tokens", "long")
            .add("theta", ArrayType(DoubleType()))
        )
        keys, masses = (
            df.repartitionById(self.tasks, "block") for df in (self._stored, state)
        )
        return (
            keys.join(masses.hint("shuffle_hash"), "block")
            .select("keys", "masses")
            .mapInArrow(unpack_mixtures, schema)
        )


def map_blocks(
    blocks: DataFrame,
    bucket_fn: Callable[[Iterator[dict]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``bucket_fn`` to each bucket and return every ``block`` with its output fields.

    ``bucket_fn`` receives one bucket's rows in order and must yield a result for each before reading the next.
    It runs as an aggregate over single-row groups because Spark loses the partitioning after other Python operators.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_schema)
    pending_rows = []
    generators_by_block = {}

    @F.arrow_udf(result_schema)
    def process_block(group: pa.Array) -> pa.Scalar:
        (row,) = group.to_pylist()
        results = (
            generators_by_block.pop(row["block"])
            if row["place"]
            else bucket_fn(iter(pending_rows.pop, None))
        )
        if row["following"] is not None:
            generators_by_block[row["following"]] = results
        pending_rows.append(row)
        return pa.scalar(next(results), arrow_type)

    return (
        blocks.groupBy("block")
        .agg(process_block(F.struct("*")).alias("result"))
        .select("block", "result.*")
    )


def iter_batch_rows(
    batches: Iterator[pa.RecordBatch | pa.StructArray],
) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def sum_log_likelihoods(state: DataFrame) -> tuple[float, ...]:
    """Return the corpus log-likelihood after each iteration."""
    totals_df = (
        state.select(F.posexplode("fits").alias("iteration", "fit"))
        .groupBy("iteration")
        .sum("fit")
    )
    return tuple(
        log_likelihood for _, log_likelihood in sorted(totals_df.collect())[1:]
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for index, (block, next_block) in enumerate(
        pairwise(chain(_blocks(batches), [None]))
    ):
        position = {"source": TaskContext.get().partitionId(), "place": index}
        yield pa.RecordBatch.from_pylist(
            [{**position, **block, "is_last": next_block is None}]
        )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        keys = batch.append_column(
            "known_tokens", pa.array(list_sums(batch["term_counts"]))
        ).drop_columns(VECTOR_COLUMNS)
        for row_slice, block in iter_count_blocks(
            batch["term_ids"], batch["term_counts"]
        ):
            buffer = pa.BufferOutputStream()
            with pa.ipc.new_stream(buffer, keys.schema) as writer:
                writer.write(keys[row_slice])
            yield {"counts": block.to_bytes(), "keys": bytes(buffer.getvalue())}
