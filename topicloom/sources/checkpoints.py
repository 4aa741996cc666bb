"""Checkpointing for iterative training, with input fingerprints to detect reusable results."""

import hashlib
import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint
from topicloom.sources.files import VersionedFolder, create_scratch_folder

logger = logging.getLogger(__name__)

# Training state has large rows, and Parquet buffers an entire row group in memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


class CheckpointManager:
    """Stores the latest state of the training run identified by ``vectors``, ``start`` and ``settings``.

    If ``folder`` is given, checkpoints outlive the application, and only a run with the same inputs
    resumes from them. Otherwise, they are written to a scratch folder and only truncate lineage.
    """

    def __init__(
        self,
        folder: str | None,
        vectors: DataFrame,
        start: np.ndarray | DataFrame,
        settings: tuple,
    ):
        spark = vectors.sparkSession
        self._folder = VersionedFolder(
            spark, folder or create_scratch_folder(spark, "training")
        )
        self._run = (
            compute_fingerprint(vectors, start, settings) if folder else "scratch"
        )
        self._lasting = bool(folder)
        self._scratch: dict[str, VersionedFolder] = {}

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a table shared by all iterations, or reuse it from an earlier attempt at this run.

        Call this before :meth:`resume`: it updates the run fingerprint, tying checkpoints to this copy of the table.
        """
        if not self._lasting:
            return checkpoint(df)
        folder = VersionedFolder(self._folder.spark, f"{self._folder.path}/{name}")
        if not folder.holds(self._run):
            _write(df, folder, self._run)
        (path,) = folder.current_paths()
        self._run = compute_fingerprint(self._run, path.rpartition("/")[2])
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def resume(self, max_iterations: int) -> tuple[int, DataFrame | None]:
        """Return the completed iteration count and saved state, or ``(0, None)`` if no checkpoint is usable."""
        for version in self._folder.current():
            run_id, _, iteration = version.label.partition(".")
            if run_id == self._run and int(iteration) <= max_iterations:
                logger.info("resuming training after iteration %s", iteration)
                return int(iteration), self._folder.spark.read.parquet(
                    *self._folder.current_paths()
                )
        return 0, None

    def save(self, state: DataFrame, iteration: int) -> DataFrame:
        """Checkpoint the state after an iteration and read it back from storage."""
        return _write(state, self._folder, f"{self._run}.{iteration}")

    def hold(self, df: DataFrame, name: str = "iteration") -> DataFrame:
        """Like :meth:`save`, but only to truncate lineage. The next call with the same ``name`` deletes the data."""
        if name not in self._scratch:
            self._scratch[name] = VersionedFolder(
                self._folder.spark, create_scratch_folder(self._folder.spark, name)
            )
        return _write(df, self._scratch[name], "")


def _write(df: DataFrame, folder: VersionedFolder, label: str) -> DataFrame:
    with folder.new_version(label=label) as path:
        df.write.mode("append").options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path)
    folder.drop_superseded()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compute_fingerprint(*inputs: object) -> str:
    """Return a short content hash of the inputs: DataFrames, arrays or values with a stable ``repr``.

    Each DataFrame is scanned once, and row order does not affect the hash.
    """
    hasher = hashlib.sha256()
    for value in inputs:
        if isinstance(value, DataFrame):
            row_hash = F.xxhash64(*value.columns, *map(F.isnull, value.columns)).cast(
                "decimal(38,0)"
            )
            value = tuple(value.agg(F.count("*"), F.sum(row_hash)).first())
        elif isinstance(value, np.ndarray):
            value = value.shape, hashlib.sha256(value.tobytes()).digest()
        hasher.update(f"{value!r};".encode())
    return hasher.hexdigest()[:16]
