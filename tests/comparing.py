"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shopledger.definitions import with_shared_ctes
from shopledger.model import TABLES

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(source_dir: str):
    """Open a DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(source_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(source_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows."""
    return connect_duckdb(source_dir).sql(with_shared_ctes(query)).fetchall()


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows in sorted order."""
    return sort_rows(df.collect())


def sort_rows(unsorted_rows) -> list[tuple]:
    def sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(
        (tuple(row) for row in unsorted_rows), key=lambda row: repr(sort_key(row))
    )


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_sql_schema(connection, query: str) -> list[tuple[str, str]]:
    """Return the names and Spark types of a query's columns."""
    columns = connection.sql(f"DESCRIBE {query}").fetchall()
    return [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in columns
    ]


def assert_matches_sql(df: DataFrame, source_dir: str, query: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the query result."""
    connection = connect_duckdb(source_dir)
    expected = get_sql_schema(connection, query)
    assert df.dtypes == expected, f"{df.dtypes} instead of {expected}"
    assert_same_rows(df.collect(), connection.sql(query).fetchall())


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
