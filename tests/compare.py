"""DataFrame assertion helpers."""

from collections.abc import Iterable

import pytest
from pyspark.sql import DataFrame


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""

    def sort_key(row):
        return [repr(value) for value in row if not isinstance(value, float)]

    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual.collect(), expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(x, rel=1e-9) if isinstance(x, float) else x
                for x in expected_row
            )


def collect_column(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.collect()]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
