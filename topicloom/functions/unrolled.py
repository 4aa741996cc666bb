"""Unrolled array transforms that support Spark code generation.

Spark interprets ``transform`` lambdas, which costs several times as much as a cheap lambda body such as a hash.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unroll limit and chunk size. Short arrays skip unused chunks. Unrolling more would cost more to compile than it saves.
_WRITTEN_OUT, _RUN = 128, 16


def transform_by_index(array_col: str, element_sql: Callable[[str], str]) -> Column:
    """Build an array the same length as ``array_col``, using ``element_sql`` to map index SQL to value SQL.

    Indices are zero-based. The last chunk may index out of bounds, so elements must be read with ``get``.
    """
    size = f"array_size({array_col})"

    def unroll_chunk(start: int) -> str:
        elements = ", ".join(element_sql(str(i)) for i in range(start, start + _RUN))
        return f"if({size} > {start}, array({elements}), array())"

    tail_indices = (
        f"if({size} > {_WRITTEN_OUT}, sequence({_WRITTEN_OUT}, {size} - 1), array())"
    )
    chunks = (
        *map(unroll_chunk, range(0, _WRITTEN_OUT, _RUN)),
        f"transform({tail_indices}, further -> {element_sql('further')})",
    )
    return F.expr(f"slice(concat({', '.join(chunks)}), 1, {size})")
