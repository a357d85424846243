"""Helpers for comparing a job's output with its reference SQL query: column names, types and all rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.schema import ORDER_CHANGES, SOURCES

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def run_sql(sql: str, source_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query against a source directory and return its schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table in (*SOURCES, ORDER_CHANGES.name):
            path = Path(source_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, source_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(sql, source_dir)
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert_same_rows(actual.collect(), expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets. Doubles are compared with a tolerance, all other values exactly."""
    left, right = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(left, right)
        if len(a) != len(b) or not all(map(_values_equal, a, b))
    ]
    assert len(left) == len(
        right
    ), f"{len(left)} rows, expected {len(right)}; first differences: {mismatches[:3]}"
    assert not mismatches, f"first differences: {mismatches[:3]}"


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right
