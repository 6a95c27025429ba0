"""Helpers for comparing Spark results with DuckDB SQL run over the same tables."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import DataFrame

from graphgauge.queries.tables import SCHEMAS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def run_sql(
    statement: str, tables_path: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a statement in DuckDB and return its schema, as (name, Spark type) pairs, and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{tables_path}/{name}.parquet'")
        result = connection.sql(statement)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def _sort_key(row: tuple) -> tuple:
    return tuple((0, 0) if value is None else (1, value) for value in row)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows(actual: DataFrame | list, expected: list) -> None:
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, statement: str, tables_path: str) -> None:
    columns, rows = run_sql(statement, tables_path)
    assert result.dtypes == columns
    assert_rows(result, rows)
