"""Helpers that avoid re-evaluating expensive column expressions.

Catalyst's predicate pushdown moves a filter below a projection by inlining the projected expression into the filter.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, which may reference it repeatedly, even inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_column_once(df: DataFrame, col_name: str, value: Column) -> DataFrame:
    """Add a column through a generator, which blocks predicate pushdown so later filters do not re-evaluate it."""
    return df.withColumn(col_name, F.explode(F.array(value)))


def explode_once(
    df: DataFrame, array_col: str, pos_col: str, element_col: str
) -> DataFrame:
    """Explode an array into one row per element with its zero-based position, and drop the array column.

    Uses ``posexplode_outer`` because a plain ``posexplode`` would first filter on the array's size.
    """
    exploded = df.select("*", F.posexplode_outer(array_col).alias(pos_col, element_col))
    return exploded.filter(F.col(pos_col).isNotNull()).drop(array_col)
