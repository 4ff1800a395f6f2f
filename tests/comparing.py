"""Helpers for comparing results with DuckDB queries and expected rows computed in Python."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from weirline.datasets import DATASETS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for dataset in DATASETS:
            connection.read_parquet(dataset.path(data_dir)).create_view(dataset.name)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows in a deterministic order, with timestamps as UTC instants."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    actual_rows = collect_sorted_rows(result)
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def assert_matches_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert _layout(actual) == _layout(expected), (_layout(actual), _layout(expected))
    assert_rows(actual, collect_sorted_rows(expected))


def _layout(table: pa.Table) -> list[tuple]:
    return [(column.name, column.type) for column in table.schema]


def _values_equal(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.6g}" if isinstance(value, float) else f"{value!s}."
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)
