"""Intermediate results, materialized as Parquet in the shared folder ``spark.checkpoint.dir``.

A materialized table truncates the lineage and survives executor loss. It also has accurate size
statistics, so Spark broadcasts it only when it really is small.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from graphgauge.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Without a checkpoint directory, local mode falls back to this variable, then to the warehouse.
LOCAL_FOLDER_VARIABLE = "GRAPHGAUGE_SCRATCH_DIR"

# Spark chooses broadcast joins by file size. Dictionary encoding can shrink repetitive data without
# limit, whereas Snappy alone reaches a compression ratio of about 20 at most.
_WRITE_OPTIONS = {"parquet.enable.dictionary": "false", "compression": "snappy"}


def _shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def scratch_folder(spark: SparkSession, prefix: str = "table") -> Folder:
    """Return a unique path under the shared folder, without creating it."""
    return (
        Folder(spark, _shared_folder(spark))
        / "graphgauge"
        / f"{prefix}-{uuid.uuid4().hex}"
    )


@dataclass(frozen=True)
class ScratchTable:
    """A materialized intermediate result and the metrics observed while writing it."""

    rows: DataFrame
    n_rows: int
    measured: dict[str, Any]
    _folder: Folder

    def drop(self) -> None:
        """Delete the table's files. Iterative jobs call this on tables that no later step reads."""
        fs, path = self._folder.resolve()
        fs.delete(path, True)


class ScratchScope:
    """Tracks the tables saved inside one ``scratch_scope``."""

    def __init__(self, parent: ScratchScope | None):
        self.tables: list[ScratchTable] = []
        self._outer = parent

    def keep(self, table: ScratchTable) -> ScratchTable:
        """Exclude a table from this scope's cleanup and move it to the parent scope, if any."""
        self.tables = [other for other in self.tables if other is not table]
        if self._outer is not None:
            self._outer.tables.append(table)
        return table


_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Drop the tables saved inside the ``with`` block on exit.

    Use this for work whose results are written elsewhere, such as a job or a streaming micro-batch.
    """
    scope = ScratchScope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for table in scope.tables:
            table.drop()


def save(
    rows: DataFrame, repetitive: Sequence[str] = (), **aggregates: Column
) -> ScratchTable:
    """Write ``rows``, computing the row count and ``aggregates`` in the same pass.

    Only the ``repetitive`` columns are dictionary-encoded.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark)
    observation = Observation()
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    observed_df = rows.observe(observation, F.expr("count(1) AS _rows"), *agg_exprs)
    dictionary_options = {
        f"parquet.enable.dictionary#{name}": "true" for name in repetitive
    }
    observed_df.write.options(**_WRITE_OPTIONS, **dictionary_options).parquet(
        folder.path
    )
    metrics = dict(observation.get)
    n_rows = metrics.pop("_rows")
    saved_df = spark.read.schema(rows.schema).parquet(folder.path)
    table = ScratchTable(saved_df, n_rows, metrics, folder)
    if (scope := _current_scope.get()) is not None:
        scope.tables.append(table)
    return table


def materialize(rows: DataFrame, repetitive: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that reuse does not recompute it."""
    return save(rows, repetitive).rows


def scan_tables(tables: Sequence[ScratchTable]) -> DataFrame:
    """Read any number of tables with the same schema in a single scan."""
    first_df = tables[0].rows
    paths = [table._folder.path for table in tables]
    return first_df.sparkSession.read.schema(first_df.schema).parquet(*paths)


def with_totals(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates as literal columns, avoiding a join or a single-partition window."""
    table = save(rows, **aggregates)
    schema = table.rows.agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    ).schema
    return table.rows.withColumns(
        {
            field.name: lit(table.measured[field.name]).cast(field.dataType)
            for field in schema
        }
    )
