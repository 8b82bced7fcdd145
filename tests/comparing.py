"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from gaugeline.sources.tables import SCHEMAS, table_path


def to_tuples(result: DataFrame | Iterable) -> list[tuple]:
    if isinstance(result, DataFrame):
        return list(zip(*(column.to_pylist() for column in result.toArrow().columns)))
    return [tuple(row) for row in result]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, including duplicates. NaN equals NaN, and floats use a tolerance."""
    actual, expected = (
        sorted(to_tuples(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def run_sql(statement: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str | Path) -> int:
    """Assert that the columns and rows match the DuckDB result, and return the row count."""
    columns, rows = run_sql(statement, data_dir)
    assert actual.columns == columns
    assert_same_rows(actual, rows)
    return len(rows)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        (1, 0.0) if math.isnan(value) else (0, value) for value in floats
    ]


def _is_close(actual: tuple, expected: tuple) -> bool:
    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return (
                math.isnan(a)
                and math.isnan(b)
                or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
            )
        return a == b

    return len(actual) == len(expected) and all(map(values_match, actual, expected))
