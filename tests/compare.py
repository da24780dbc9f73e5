"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from blotter import sqlspec
from blotter.sources.inputs import SCHEMAS, get_input_path

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(get_input_path(data_dir, table))
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM '{file_pattern}'")
    return connection


def run_reference_sql(data_dir: str, statement_name: str) -> list[dict]:
    """Run one of the library's reference SQL statements in DuckDB and return its rows as dicts."""
    result = database(data_dir).execute(sqlspec.statement(statement_name))
    column_names = [column[0] for column in result.description]
    return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def assert_matches_reference_sql(
    df: DataFrame, data_dir: str, statement_name: str
) -> None:
    """Assert that `df` has the same column names, types and rows as the reference SQL result."""
    result = database(data_dir).execute(sqlspec.statement(statement_name))
    duckdb_dtypes = [(name, str(dtype)) for name, dtype, *_ in result.description]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in duckdb_dtypes
    ]
    assert_same_rows(df, result.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates, with a tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
