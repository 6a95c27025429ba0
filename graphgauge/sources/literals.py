"""Build small DataFrames of settings and metrics from Python values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Like ``createDataFrame`` for a flat schema, but with a known size and no Python workers."""
    column_names = [column.split()[0] for column in schema.split(",")]
    records_json = json.dumps(
        [dict(zip(column_names, row, strict=True)) for row in rows]
    )
    return spark.sql(
        "SELECT inline(from_json(?, ?))", [records_json, f"array<struct<{schema}>>"]
    )
