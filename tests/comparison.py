"""Helpers for comparing results, ignoring row order and floating-point rounding errors."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fleetsentry.schemas import TABLES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    for table_name in TABLES:
        path = Path(data_dir, f"{table_name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.sql(f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'")
    return conn


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the input tables and return its rows."""
    with connect_duckdb(data_dir) as conn:
        return conn.sql(sql).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    sorted_rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )
    return [values[0] for values in sorted_rows] if len(columns) == 1 else sorted_rows


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns, column order and rows (including duplicates) match in any row order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sorted_results = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(values: Iterable) -> list:
    return [
        (value is None, float(f"{value:.8g}") if isinstance(value, float) else value)
        for value in values
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-7, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted
