"""Column expressions for weight vectors: validation, quantization, distance and top-k selection."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coordinates are compared as integer multiples of 1 / SCALE, which makes distances and ties exact.
SCALE = 100_000
MAX_COORDINATE = 1000


def all_in_range(vector: Column, low: float, high: float) -> Column:
    """Check that the vector is non-empty and contains only numbers in ``[low, high]``."""
    # Nulls sort first and NaN sorts last, so checking the two extremes covers every element.
    sorted_vector = F.sort_array(vector)
    in_range = (F.get(sorted_vector, 0) >= low) & (F.array_max(vector) <= high)
    return F.coalesce(in_range, F.lit(False))


def is_mixture(theta: Column, topic_count: int) -> Column:
    """Check that ``theta`` has one weight in [0, 1] per topic. An all-zero vector is valid."""
    return (F.size(theta) == topic_count) & all_in_range(theta, 0, 1)


def has_nonzero_weight(theta: Column) -> Column:
    """Check for a positive weight. An all-zero mixture represents text with no in-vocabulary terms."""
    return F.array_max(theta) > 0


def quantize(vector: Column) -> Column:
    """Multiply by :data:`SCALE` in double precision and truncate toward zero."""
    return F.transform(vector, lambda x: (x.cast("double") * SCALE).cast("int"))


def dequantize(vector: Column) -> Column:
    """Convert a quantized vector back to its original units."""
    return F.transform(vector, lambda x: x / SCALE)


def squared_distance(left: Column, right: Column) -> Column:
    """Compute the exact squared Euclidean distance between two quantized vectors of equal length."""
    diffs = F.zip_with(left, right, lambda a, b: a.cast("long") - b)
    sum_of_squares = F.aggregate(
        diffs, F.lit(0).cast("long"), lambda acc, diff: acc + diff * diff
    )
    return F.coalesce(sum_of_squares, F.raise_error("vectors differ in length"))


def to_distance(squared_dist: Column) -> Column:
    """Convert a squared distance between quantized vectors to a Euclidean distance in the original units."""
    return F.sqrt(squared_dist) / SCALE


def euclidean_distance(left_col: str, right_col: str) -> Column:
    """Compute the Euclidean distance between two vector columns, quantized as in nearest neighbor search."""
    return to_distance(
        squared_distance(quantize(F.col(left_col)), quantize(F.col(right_col)))
    )


def sum_vectors(col_name: str, length: int) -> Column:
    """Sum a column of equal-length vectors element-wise, with partial aggregation before the shuffle."""
    return F.expr(
        f"array({', '.join(f'coalesce(sum({col_name}[{i}]), 0)' for i in range(length))})"
    )


def top_k_entries(weights: Column, k: int) -> Column:
    """Return the ``k`` largest entries with their index (``place``) and ``weight``, breaking ties by lowest index."""
    return F.slice(_sorted_entries(weights, sign=-1), 1, k)


def sort_entries_ascending(weights: Column) -> Column:
    """Return all entries with their index (``place``) and ``weight``, sorted by ascending weight, then index."""
    return _sorted_entries(weights, sign=1)


def argmax(weights: Column) -> Column:
    """Return the zero-based index of the first maximum."""
    return F.array_position(weights, F.array_max(weights)) - 1


def _sorted_entries(weights: Column, sign: int) -> Column:
    def build_entry(weight: Column, index: Column) -> Column:
        return F.struct(
            (weight * sign).alias("order"), index.alias("place"), weight.alias("weight")
        )

    return F.sort_array(F.transform(weights, build_entry))
