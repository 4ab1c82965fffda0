"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from metrolens.plans.statements import render_statement
from metrolens.sources.dataset import TABLE_SCHEMAS, TOPICS


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for table in (*TOPICS, *TABLE_SCHEMAS):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(render_statement(name)).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in a deterministic order, with timestamps as naive UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    normalized = [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]
    return sorted(normalized, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    actual_rows = to_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ]
    assert (
        len(actual_rows) == len(expected_rows) and not mismatches
    ), f"{len(actual_rows)} rows for {len(expected_rows)}; {mismatches[:2]}"


def assert_matches_reference_sql(
    actual: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    expected = run_reference_sql(name, data_dir)
    assert actual.schema.names == expected.schema.names
    assert_same_rows(actual, to_sorted_rows(expected))
