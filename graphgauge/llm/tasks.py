"""Helpers for running the operators' Python code inside Spark tasks in size-limited batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from graphgauge.llm.arrays import (
    lengths_to_offsets,
    iter_batch_ranges,
    run_starts,
    from_lists,
)
from graphgauge.plans.workers import ship_package

# Sized so that the intermediate arrays for one batch of text fit in the CPU cache.
BATCH_BYTES = 1 << 19
# Per-row overhead added to the text size, which also caps the number of rows in a batch.
ROW_BYTES = 64

_ROWS_PER_BATCH = 512
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "7m"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _configure_workers(spark: SparkSession) -> None:
    """Ship the package and default to small Arrow batches, since each is buffered many times."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    ship_package(spark.sparkContext)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete a step's shuffle files once its table is written, unless configured otherwise."""
    if spark.conf.get(_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_CLEANUP_SETTING)


def _release_free_memory() -> None:
    """Release unused memory so that workers reused across jobs do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_slices(texts: pa.Array, batch_size: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``batch_size`` bytes or ids. A larger row gets its own slice."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    sizes = length_fn(texts).fill_null(0).to_numpy().astype(np.int64)
    return (
        slice(*bounds)
        for bounds in iter_batch_ranges(
            lengths_to_offsets(sizes + ROW_BYTES), batch_size
        )
    )


def make_text_udf(
    spark: SparkSession,
    compute: Callable[..., pa.Array],
    return_type: str,
    batch_size: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``compute`` in batches sized by the first (text) column."""
    _configure_workers(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = iter_text_slices(columns[0], batch_size)
        results = [compute(*(column[chunk] for column in columns)) for chunk in chunks]
        _release_free_memory()
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark does not evaluate it for both a filter and a projection.
    return arrow_udf(apply, return_type).asNondeterministic()


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function from this library, handling worker setup and cleanup."""
    _configure_workers(rows.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from compute(batches)
        _release_free_memory()

    return rows.mapInArrow(apply, schema)


def map_rows(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Run ``map_batches`` with a function that yields individual rows as dicts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = compute(batches)
        while records := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return map_batches(rows, compute_batches, schema)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict keyed by column name, with numeric lists as NumPy arrays."""

    def column_to_list(column: pa.Array) -> list:
        if not pa.types.is_list(column.type):
            return column.to_pylist()
        values, offsets = from_lists(column)
        return [values[start:end] for start, end in pairwise(offsets.tolist())]

    for batch in batches:
        names = batch.schema.names
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            columns = batch.slice(offset, _ROWS_PER_BATCH).columns
            yield from (
                dict(zip(names, row)) for row in zip(*map(column_to_list, columns))
            )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric ``key`` so that no group spans two batches."""
    pending = None
    for batch in filter(len, batches):
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        last_group_start = int(run_starts(batch[key].to_numpy())[-1])
        if last_group_start:
            yield batch[:last_group_start]
        pending = batch[last_group_start:]
    if pending is not None:
        yield pending
