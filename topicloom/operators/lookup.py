"""Text transforms backed by a word lookup table of any size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from topicloom.cluster import checkpoint, collect_if_small, share
from topicloom.kernels.arrays import run_starts

Step = Callable[[pa.Array], pa.Array]

# Bytes of text per lookup batch. Each text counts as at least _MIN_TEXT_BYTES, which also caps rows per batch.
_PORTION_BYTES = 8 << 20
_MIN_TEXT_BYTES = 256


def with_matches(rows: DataFrame, candidates: Column, table: DataFrame) -> DataFrame:
    """Add ``matches``: the entries of ``table`` whose first column is among a row's candidates.

    This is a shuffle join salted by partition id. Each partition fetches its own copy of a word once,
    so common words do not become hot keys. A row's matches are bounded by its candidates, and null if none.
    """
    join_key = table.columns[0]
    id_columns = {
        "row_key": F.monotonically_increasing_id(),
        "salt": F.spark_partition_id(),
    }
    keyed_rows = checkpoint(
        rows.withColumn("candidates", F.array_distinct(candidates)).withColumns(
            id_columns
        )
    )
    lookup_keys = keyed_rows.select(
        *id_columns, F.explode("candidates").alias(join_key)
    )
    salted_entries = (
        lookup_keys.select("salt", join_key).distinct().join(table, join_key)
    )
    entry_set = F.collect_set(F.struct(*table.columns))
    matches = (
        lookup_keys.join(salted_entries, ["salt", join_key])
        .groupBy("row_key")
        .agg(entry_set.alias("matches"))
    )
    return (
        keyed_rows.drop("candidates").join(matches, "row_key", "left").drop(*id_columns)
    )


class Lookup:
    """A vectorized transform of the ``text`` column, built by ``build_transform`` from a word table.

    A small table is broadcast to avoid a shuffle. A large one is joined to the words that
    ``extract_candidates`` finds in each batch of texts, and the transform is built from that batch's
    matches. Each word is fetched once per batch, regardless of how many texts contain it.
    """

    def __init__(
        self,
        table: DataFrame,
        build_transform: Callable[[pa.Table], Step],
        extract_candidates: Callable[[Column], Column],
        output: str,
        output_type: str,
    ):
        self._table = table
        self._build = build_transform
        self._candidates = extract_candidates
        self._output = output
        self._output_type = output_type
        entries = collect_if_small(table)
        self._step = (
            None
            if entries is None
            else share(table.sparkSession, build_transform(entries))
        )

    def __call__(self, rows: DataFrame) -> DataFrame:
        transform_bc = self._step

        def apply_transform(texts: pa.Array) -> pa.Array:
            return transform_bc.value(texts)

        if transform_bc is None:
            return self._by_portion(rows)
        return rows.withColumn(
            self._output, F.arrow_udf(apply_transform, self._output_type)("text")
        )

    def _by_portion(self, rows: DataFrame) -> DataFrame:
        build_transform = self._build
        join_key = self._table.columns[0]

        def transform_batch(texts: pa.Table, matches: pa.Table) -> pa.Table:
            transform = build_transform(matches.drop_columns("portion"))
            return texts.append_column(
                "looked_up", transform(texts["text"].combine_chunks())
            )

        batch_key = F.struct(
            F.spark_partition_id().alias("source"),
            _text_batch_id(F.col("text")).alias("run"),
        )
        rows = checkpoint(rows.withColumn("portion", batch_key))
        # The transform is expensive per byte, so distribute batches as evenly as the input instead of relying on AQE.
        partition_count = max(rows.rdd.getNumPartitions(), 1)
        rows = rows.withColumn(
            "portion", F.col("portion.source") + F.col("portion.run") * partition_count
        )
        lookup_keys = rows.select(
            "portion", F.explode_outer(self._candidates(F.col("text"))).alias(join_key)
        ).distinct()
        entries = lookup_keys.join(self._table.distinct().hint("merge"), join_key)
        # Re-alias the columns so that Spark can disambiguate the two sides of the cogroup.
        texts, matches = (
            df.toDF(*df.columns).repartitionById(partition_count, "portion")
            for df in (rows, entries)
        )
        schema = StructType(list(rows.schema)).add(
            "looked_up", DataType.fromDDL(self._output_type)
        )
        result = (
            texts.groupBy("portion")
            .cogroup(matches.groupBy("portion"))
            .applyInArrow(transform_batch, schema)
        )
        return result.withColumn(self._output, F.col("looked_up")).drop(
            "portion", "looked_up"
        )


def _text_batch_id(text: Column) -> Column:
    """Assign batch ids to consecutive rows within a partition, bounding the amount of text per batch."""
    batch_bytes = _PORTION_BYTES

    @F.arrow_udf("int")
    def assign_batch_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        byte_offset = 0
        for batch in batches:
            sizes = batch.to_numpy().astype(np.int64)
            yield pa.array((byte_offset + run_starts(sizes)) // batch_bytes, pa.int32())
            byte_offset += sizes.sum()

    return assign_batch_ids.asNondeterministic()(
        F.greatest(F.octet_length(text), F.lit(_MIN_TEXT_BYTES))
    )
