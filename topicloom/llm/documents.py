"""Shared helpers for document operators: join keys, Arrow batch sizes and pass-through of input columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.cluster import broadcast_if_small

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_text_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB, unless the session already configures a size.

    Documents fill the default 64 MiB batches, and both the JVM and the Python worker keep off-heap copies.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 4 << 20)


def digest(value: Column | str) -> Column:
    """Return a 128-bit hash, wide enough to make collisions negligible across trillions of values."""
    halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), value)), 16, "0") for salt in range(2)
    )
    return F.unhex(F.concat(*halves))


def document_key() -> Column:
    """Build a compact, non-null key from a row's id and text hash. It sorts by id, nulls last."""
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def packed(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in the struct ``row`` to avoid name collisions, and add ``extra_columns``."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items())
    )


def unpack_columns(rows: DataFrame, **outputs: Column) -> DataFrame:
    """Undo :func:`packed`. Each output replaces the column of the same name, or is appended if there is none."""
    names = rows.schema["row"].dataType.names
    columns = [
        outputs.pop(name.lower(), F.col("row")[name]).alias(name) for name in names
    ]
    return rows.select(
        *columns, *(column.alias(name) for name, column in outputs.items())
    )


def join_findings(
    documents: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join :func:`packed` documents to ``findings`` on its ``document`` column, which holds a :func:`document_key`."""
    return packed(documents, document=document_key()).join(
        broadcast_if_small(findings), "document", how
    )
