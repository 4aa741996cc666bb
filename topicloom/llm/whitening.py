"""PCA whitening for embeddings: project onto the principal axes and scale each axis to unit variance."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint, share
from topicloom.functions.vectors import all_in_range
from topicloom.kernels.arrays import from_matrix, list_values
from topicloom.limits import MODEL_WEIGHTS
from topicloom.llm.kernels.spectral import leading_eigenpairs
from topicloom.operators.partial_sums import (
    PARTIAL_SCHEMA,
    PARTIAL_TYPES,
    sum_partials,
    to_partial_rows,
)

# Sums of squares of larger entries could overflow.
_MAX_ENTRY = 1e100


@dataclass(frozen=True)
class Moments:
    """The count, mean and population covariance of a set of vectors.

    The mean is ``origin + offset``. Storing the two separately avoids precision loss when centring
    vectors that are far from zero.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Moments":
        """Compute the moments of a column's valid vectors in two passes: the mean, then the scatter matrix.

        Vectors are not shuffled. Each task emits one partial sum, and these are combined by tree aggregation.
        """
        vector = F.col(column).cast("array<double>")
        vectors = checkpoint(
            df.select(vector.alias("vector")).filter(_is_finite(F.col("vector")))
        )
        mode_row = (
            vectors.groupBy(F.size("vector").alias("width"))
            .count()
            .orderBy(F.desc("count"), "width")
            .first()
        )
        if mode_row is None:
            return cls(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
        dim, count = mode_row
        if dim**2 > MODEL_WEIGHTS.of(df.sparkSession):
            raise ValueError(
                f"the covariance of {dim} dimensions exceeds {MODEL_WEIGHTS.key}"
            )
        vectors = vectors.filter(F.size("vector") == dim)
        origin = (
            _sum_over_batches(vectors, (1, dim), lambda matrix: matrix.sum(axis=0))[0]
            / count
        )

        def compute_centred_sums(matrix: np.ndarray) -> np.ndarray:
            centred = matrix - origin
            return np.vstack([centred.sum(axis=0), centred.T @ centred])

        moments = (
            _sum_over_batches(vectors, (dim + 1, dim), compute_centred_sums) / count
        )
        return cls(
            count, origin, moments[0], moments[1:] - np.outer(moments[0], moments[0])
        )


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted to ``moments``. The principal ``axes`` are columns, in descending variance order."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, column: str = "embedding", components: int | None = None
    ) -> "Whitening":
        """Fit the top ``components`` principal components of the valid vectors, or all components by default.

        A vector is invalid if it is null or empty, has an entry that is null, NaN or above 1e100 in magnitude,
        or does not have the most common length (ties go to the shorter). Vectors are not deduplicated.
        Zero-variance directions cannot be whitened and are dropped, so empty or constant input yields no
        components. Components with equal variance use an arbitrary orthogonal basis of their subspace.
        Each axis's sign is chosen so that its largest-magnitude entry is positive.
        """
        moments = Moments.of(df, column)
        dim = len(moments.origin)
        variances, axes = leading_eigenpairs(
            moments.covariance, dim if components is None else components
        )
        has_variance = variances > 10 * dim * np.finfo(float).eps * variances.max(
            initial=0
        )
        signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T]
        return cls(moments, variances[has_variance], (axes * signs)[:, has_variance])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()

    def apply(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add or replace the ``whitened`` array column, which is null for invalid vectors.

        Preserves all rows and other columns, and does not shuffle.
        """
        dim = len(self.axes)
        projection = (
            self.moments.origin,
            self.moments.offset,
            self.axes / np.sqrt(self.variances),
        )
        broadcast_projection = share(df.sparkSession, projection)

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            origin, offset, scaled_axes = broadcast_projection.value
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            matrix = list_values(vectors).reshape(is_valid.sum(), dim)
            whitened = from_matrix((matrix - origin - offset) @ scaled_axes)
            return whitened.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

        vector = F.col(column).cast("array<double>")
        return df.withColumn(
            "whitened",
            whiten(F.when(_is_finite(vector) & (F.size(vector) == dim), vector)),
        )

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Whiten ``df`` and return the maximum absolute difference between its covariance and the identity matrix."""
        covariance = Moments.of(
            self.apply(df.select(column), column), "whitened"
        ).covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _is_finite(vector: Column) -> Column:
    return all_in_range(vector, -_MAX_ENTRY, _MAX_ENTRY)


def _sum_over_batches(
    vectors: DataFrame,
    shape: tuple[int, int],
    batch_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch of vectors as a matrix and sum the results."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += batch_fn(list_values(batch["vector"]).reshape(-1, shape[1]))
        yield pa.RecordBatch.from_pylist(
            to_partial_rows(total), pa.schema(PARTIAL_TYPES)
        )

    return sum_partials(
        vectors.mapInArrow(sum_partition, PARTIAL_SCHEMA),
        vectors.rdd.getNumPartitions(),
        np.zeros(shape),
    )
