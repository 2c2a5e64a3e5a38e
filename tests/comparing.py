"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def fetch(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, optionally selecting column expressions first."""
    return _sort_rows((df.selectExpr(*columns) if columns else df).collect())


def assert_same_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order and allowing a small tolerance for doubles."""
    actual_rows = rows(actual)
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{actual.columns}\n{row}\n{expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match the result of running the SQL in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(sql)
        assert actual.dtypes == [
            (name, _SPARK_TYPES.get(str(dtype)))
            for name, dtype, *_ in result.description
        ], f"{actual.dtypes}\n{[column[:2] for column in result.description]}"
        assert_same_rows(actual, result.fetchall())


def _sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, records), key=sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12)
    return one == other
