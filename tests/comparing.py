"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import math

import duckdb
from pyspark.sql import DataFrame

from tillbook.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "bigint[]": "array<bigint>",
}


def connect_duckdb(data_dir: str):
    """Return an in-process DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring row order and comparing floats with a small tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `df` has the same column names, types and rows as the SQL result, and return the row count."""
    expected = connect_duckdb(data_dir).sql(sql)
    spark_types = [
        _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types))
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    rows = df.collect()
    assert_same_rows(rows, expected.fetchall())
    return len(rows)
