"""Helpers for comparing Spark and DuckDB results by column names, types and rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from curbside.sources.schemas import SCHEMAS

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the export."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
    return connection


def fetch(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_same_rows(
    actual: Sequence[tuple], expected: Sequence[tuple], ordered=False
) -> None:
    """Assert that the rows are equal, comparing floats within a small tolerance."""
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str, ordered=False) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = (str(column_type).lower() for column_type in expected.types)
        expected_schema = [
            (name, _SPARK_TYPES.get(t, t)) for name, t in zip(expected.columns, types)
        ]
        assert df.dtypes == expected_schema, f"{df.dtypes} != {expected_schema}"
        assert_same_rows(
            [tuple(row) for row in df.collect()], expected.fetchall(), ordered
        )


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
