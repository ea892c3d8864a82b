"""Helpers for comparing Spark results with DuckDB results and plain Python rows, ignoring row order."""

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
}


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(
        map(_as_tuple, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def counts_and_means(summary: DataFrame) -> dict:
    """Return the ride count and mean distance for each day in the summary."""
    return {row.dt_refe: (row.qt_corr, row.vl_avg_dist) for row in summary.collect()}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view over each dataset in the directory."""
    connection = duckdb.connect(config={"threads": 2})
    for location in Path(data_dir).glob("*.parquet"):
        files = location / "*.parquet" if location.is_dir() else location
        connection.read_parquet(str(files)).create_view(location.stem)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the datasets and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(_as_tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), _format_diff(actual, expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"


def _as_tuple(row) -> tuple:
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


def _format_diff(actual: list, expected: list) -> str:
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    return f"{len(actual)} rows instead of {len(expected)}: surplus {list(unexpected)[:3]}, lacking {list(missing)[:3]}"
