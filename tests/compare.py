"""Helpers for comparing query results with each other and with their reference SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from marquee.sources.inputs import INPUT_SCHEMAS, input_path
from marquee.sources.table import StoredTable
from marquee.sqltext import statement

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB against the input tables in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(input_path(data_dir, name)).create_view(name)
    return connection.sql(sql)


def collect_rows(df: DataFrame) -> list[tuple]:
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return list(zip(*columns, strict=True))


def count_rows_on_disk(table: StoredTable) -> int:
    """Count the rows in all of a table's Parquet files, including non-current versions."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(table.path).rglob("*.parquet")
    )


def _sort_key(row: Sequence) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a small tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        if len(left) != len(right) or not all(map(_values_match, left, right)):
            raise AssertionError(
                f"got {left} of {len(actual_rows)}, expected {right} of {len(expected_rows)}"
            )
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_statement(actual: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that the schema and rows match the named SQL statement, and return the row count."""
    expected = run_sql(data_dir, statement(query_name))
    types = [
        _SPARK_TYPE_NAMES.get(dtype, dtype)
        for dtype in map(str.lower, map(str, expected.types))
    ]
    expected_dtypes = list(zip(expected.columns, types, strict=True))
    assert (
        actual.dtypes == expected_dtypes
    ), f"got {actual.dtypes}, expected {expected_dtypes}"
    expected_rows = expected.fetchall()
    assert_same_rows(actual, expected_rows)
    return len(expected_rows)
