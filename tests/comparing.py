"""Helpers for comparing a DataFrame with expected rows or DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from chargegap.schemas import INPUT_TABLES


def run_duckdb(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(query).arrow())


def table_to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, preserving their order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    left, right = (
        sorted(
            table_to_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for one, other in zip(left, right):
        assert one == other or all(map(_values_match, one, other)), f"{one} != {other}"
        assert len(one) == len(other)
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    actual = df.toArrow()
    expected = run_duckdb(query, data_dir)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema} != {expected.schema}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert_same_rows(table_to_tuples(actual), table_to_tuples(expected))


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_key(row: tuple) -> tuple:
    def normalise(value: object) -> object:
        if isinstance(value, float):
            return round(value, 7)
        return value.timestamp() if isinstance(value, datetime) else value

    return tuple((value is None, normalise(value)) for value in row)
