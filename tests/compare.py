"""Helpers for comparing query results with expected results from DuckDB or plain Python."""

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, loading any referenced Parquet tables found in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", statement):
                parquet_path = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {path.stem} AS SELECT * FROM read_parquet('{parquet_path}')"
                )
        return connection.sql(statement).to_arrow_table()


def tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples. Timestamps are timezone-aware, so the system time zone has no effect."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so floating-point error rarely affects row order."""
    exact_keys = [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    float_keys = [
        (
            (1, value)
            if isinstance(value, float) and not math.isnan(value)
            else (0, value is None)
        )
        for value in row
    ]
    return (*exact_keys, *float_keys)


def _cells_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for float summation error."""
    actual_rows = sorted(tuples(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]} / {expected_rows[:5]}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_cells_equal, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "instant" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of the DuckDB statement."""
    actual_table = actual.toArrow()
    expected_table = run_sql(statement, data_dir)
    assert _get_column_types(actual_table) == _get_column_types(
        expected_table
    ), f"{_get_column_types(actual_table)} instead of {_get_column_types(expected_table)}"
    assert_rows(actual_table, tuples(expected_table))
