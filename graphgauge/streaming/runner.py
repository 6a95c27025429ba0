"""Helpers for starting streaming queries and creating streaming sources."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from graphgauge.plans.skew import PARTITIONS_SETTING, shuffle_partitions
from graphgauge.sources.files import Folder
from graphgauge.sources.text import with_file_name
from graphgauge.streaming.tables import UpsertTable

# State grows with the graph, so use RocksDB to keep it off the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class RunningJob:
    """A job's streaming queries and the output table they update."""

    table: UpsertTable
    queries: Sequence[StreamingQuery]

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def result(self) -> DataFrame:
        """Wait for the queries to terminate and read the table. If one fails, all are stopped."""
        running = self.queries
        try:
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self.table.read()


def start_foreach_batch(
    updates: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    job_dir: Folder,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new and updated rows."""
    writer = updates.writeStream.outputMode("update").foreachBatch(process_batch)
    with _default_state_settings(updates.sparkSession):
        return _start_query(writer, job_dir / "progress" / "table", every)


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set missing state configs, so that a query copies them when it starts."""
    with _settings_lock:
        defaults = {
            **STATE_SETTINGS,
            PARTITIONS_SETTING: str(shuffle_partitions(spark)),
        }
        missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in missing_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


def start_quarantine(
    rejected_df: DataFrame, job_dir: Folder, every: str | None
) -> StreamingQuery:
    """Append rejected rows, exactly once, to the job's ``quarantine`` Parquet table."""
    writer = rejected_df.writeStream.format("parquet").option(
        "path", (job_dir / "quarantine").path
    )
    return _start_query(writer, job_dir / "progress" / "quarantine", every)


def _start_query(
    writer: DataStreamWriter, checkpoint_dir: Folder, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir.path)
        .trigger(**trigger)
        .start()
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``file_name, line`` from text files as they arrive in a directory."""
    reader = spark.readStream.options(**_batch_limit_options(files_per_batch))
    return with_file_name(reader.text(path, recursiveFileLookup=True))


def stream_rows(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a directory."""
    return (
        spark.readStream.schema(schema)
        .options(**_batch_limit_options(files_per_batch))
        .parquet(path)
    )


def replay_lines(spark: SparkSession, path: str, n_batches: int) -> DataFrame:
    """Replay an existing directory of text files as about ``n_batches`` micro-batches."""
    n_files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).count()
    return stream_lines(spark, path, math.ceil(n_files / n_batches))


def replay_rows(df: DataFrame, path: str, n_batches: int) -> DataFrame:
    """Stage a table at ``path`` and replay it as about ``n_batches`` micro-batches for backfill."""
    spark = df.sparkSession
    rows_per_file = math.ceil(df.count() / (n_batches * shuffle_partitions(spark)))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    n_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    return stream_rows(spark, path, df.schema, math.ceil(n_files / n_batches))


def _batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
