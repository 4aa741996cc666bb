"""Helpers for shared storage, checkpointing and size-checked broadcasts."""

import atexit
import pickle
import re
import shutil
import tempfile
import uuid
from contextlib import suppress
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from topicloom.limits import BROADCAST_BYTES, BROADCAST_ROWS

T = TypeVar("T")

_checkpoints: WeakSet[DataFrame] = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="topicloom-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def checkpoint(rows: DataFrame, *columns: str) -> DataFrame:
    """Checkpoint ``rows``, or only the given columns, to shared storage unless already checkpointed.

    The result can be read repeatedly and stays the same even if an executor is lost.
    """
    result = rows.select(*columns) if columns else rows
    if rows not in _checkpoints:
        get_shared_folder(rows.sparkSession)
        result = result.checkpoint()
    _checkpoints.add(result)
    return result


def clone_session(spark: SparkSession, conf_overrides: dict[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` plus overrides, without affecting the caller's other queries."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | conf_overrides).items():
        if initial_conf.get(key) != value:
            # The session config may include application-level settings, which Spark refuses to set at runtime.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    return session


def bind_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    """Bind ``rows`` to another session of this application so the query is planned with that session's config."""
    view_name = f"topicloom_{uuid.uuid4().hex}"
    database = session.conf.get("spark.sql.globalTempDatabase")
    rows.createGlobalTempView(view_name)
    try:
        return session.table(f"{database}.{view_name}")
    finally:
        session.catalog.dropGlobalTempView(view_name)


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect a lookup table as an Arrow table, or return ``None`` if it exceeds the broadcast limits."""
    spark = df.sparkSession
    max_rows = BROADCAST_ROWS.of(spark)
    arrow_table = df.limit(max_rows + 1).toArrow()
    return (
        arrow_table
        if len(arrow_table) <= max_rows
        and arrow_table.nbytes <= BROADCAST_BYTES.of(spark)
        else None
    )


def _estimate_byte_size(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value within a row."""
    if isinstance(data_type, (StringType, BinaryType)):
        num_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        num_bytes = sum(
            (
                _estimate_byte_size(value[field.name], field.dataType)
                for field in data_type
            ),
            F.lit(0),
        )
    elif isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("long")
        num_bytes = F.aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_byte_size(x, data_type.elementType),
        )
    else:
        return F.lit(8)
    return F.coalesce(num_bytes, F.lit(0)) + 8


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if it is within the limits. Map columns are not supported."""
    spark, df = df.sparkSession, checkpoint(df)
    size_exprs = [
        _estimate_byte_size(F.col(field.name), field.dataType) for field in df.schema
    ]
    row_count, *sizes = df.agg(F.count("*"), *map(F.sum, size_exprs)).first()
    can_broadcast = row_count <= BROADCAST_ROWS.of(spark) and sum(
        filter(None, sizes)
    ) <= BROADCAST_BYTES.of(spark)
    return F.broadcast(df) if can_broadcast else df


class _CodeShippingWrapper:
    """Serializes a value with cloudpickle to include the classes it needs, and unpickles to that value."""

    def __init__(self, value: object):
        self._payload = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._payload,)


def share(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a Python object. The caller is responsible for checking its size."""
    return spark.sparkContext.broadcast(_CodeShippingWrapper(value))
