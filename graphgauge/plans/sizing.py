"""Partition sizing that scales the task count with the input, so that tasks do not spill."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.graphgauge.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_MIN_SCAN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLED_ROW_BYTES = 16

_lock = threading.Lock()
# Per session: the config keys that were unset, and the task count requested by each running step.
_partition_requests: dict[SparkSession, tuple[list[str], list[int]]] = {}


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def required_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows`` narrow rows, or 0 if default parallelism is enough."""
    n_tasks = math.ceil(n_rows / _rows_per_task(spark))
    return n_tasks if n_tasks > spark.sparkContext.defaultParallelism else 0


def repartition_for_size(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys``, sized for ``n_rows`` narrow rows no matter when the plan runs."""
    n_tasks = required_task_count(df.sparkSession, n_rows)
    return df.repartition(n_tasks, *keys) if n_tasks else df.repartition(*keys)


@contextmanager
def small_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Scale scan and shuffle parallelism to ``n_rows`` for jobs run inside the ``with`` block.

    Unlike ``repartition``, this allows map-side aggregation of a hub's rows before the shuffle.
    Only unset config keys are set, and they are unset again when the last active block exits.
    """
    if not (n_tasks := required_task_count(spark, n_rows)):
        yield
        return
    with _lock:
        keys = (
            _INITIAL_PARTITIONS_SETTING,
            _MIN_SCAN_PARTITIONS_SETTING,
            _ADVISORY_SIZE_SETTING,
        )
        unset_keys = [key for key in keys if spark.conf.get(key, None) is None]
        unset_keys, task_counts = _partition_requests.setdefault(
            spark, (unset_keys, [])
        )
        task_counts.append(n_tasks)
        overrides = {
            _INITIAL_PARTITIONS_SETTING: max(
                *task_counts, int(spark.conf.get("spark.sql.shuffle.partitions"))
            ),
            _MIN_SCAN_PARTITIONS_SETTING: max(task_counts),
            _ADVISORY_SIZE_SETTING: _SHUFFLED_ROW_BYTES * _rows_per_task(spark),
        }
        for key in unset_keys:
            spark.conf.set(key, overrides[key])
    try:
        yield
    finally:
        with _lock:
            task_counts.remove(n_tasks)
            if not task_counts:
                del _partition_requests[spark]
                for key in unset_keys:
                    spark.conf.unset(key)
