"""Sink for the streaming jobs: a keyed Parquet table with one upsert per micro-batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from graphgauge.plans.broadcast import can_broadcast
from graphgauge.plans.scratch import materialize
from graphgauge.plans.tallies import sum_by_key
from graphgauge.sources.files import Folder

_BATCH_PREFIX = "batch-"
_ROW_COUNT = "_ROW_COUNT"

# Number of batches between full snapshots, which bounds how many batches a reader has to merge.
SNAPSHOT_INTERVAL = 16

# Recomputing and broadcasting keys is only worthwhile if each one avoids shuffling several rows.
_ROWS_PER_BROADCAST_KEY = 4


def _is_snapshot(batch_id: int) -> bool:
    return batch_id > 0 and batch_id % SNAPSHOT_INTERVAL == 0


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that returns the latest row for each key.

    Each batch writes its changed rows to its own directory and is visible only once complete.
    Writes are idempotent: a batch that Spark replays after a restart is not written twice and reads
    the table as it was before that batch, which gives exactly-once semantics.
    """

    folder: Folder
    keys: Sequence[str]
    schema: str

    def _batch_folder(self, batch_id: int) -> Folder:
        return self.folder / f"{_BATCH_PREFIX}{batch_id:010d}"

    def has_batch(self, batch_id: int) -> bool:
        return self._batch_folder(batch_id).latest_version() is not None

    def n_batches(self) -> int:
        """Return the number of committed batches."""
        batch_names = [
            name for name in self.folder.names() if name.startswith(_BATCH_PREFIX)
        ]
        if not batch_names:
            return 0
        last_id = int(batch_names[-1].removeprefix(_BATCH_PREFIX))
        return last_id + 1 if self.has_batch(last_id) else last_id

    def history(self, before: int | None = None) -> DataFrame:
        """Return all row versions from the last snapshot onward, with their ``_batch``.

        If no key is repeated, these are exactly the rows of the table.
        """
        return self._scan(self._since_snapshot(before))

    def n_rows(self, before: int | None = None) -> int:
        """Return the number of rows in ``history``, using the counts recorded at write time."""
        return sum(map(self._row_count, self._since_snapshot(before)))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch."""
        return self._newest(self.history(before))

    def look_up(
        self, keys_df: DataFrame, before: int, at_most: int | None = None
    ) -> DataFrame:
        """Like ``read``, but merge only the keys in ``keys_df``.

        A caller that joins the result to ``keys_df`` can pass ``at_most``, an upper bound on the
        row count of ``keys_df``. A small key set is then broadcast to filter a large table during
        the scan. Otherwise all keys are returned for the caller's join to filter, so that
        ``keys_df`` is computed and shuffled only once.
        """
        history = self.history(before)
        if at_most is not None:
            if not self._broadcast_pays(at_most, before):
                return self._newest_in_key_order(history)
            keys_df = broadcast(keys_df)
        return self._newest(history.join(keys_df, list(self.keys), "left_semi"))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's new and updated rows, which must be unique by key."""
        if self.has_batch(batch_id):
            # A replayed batch must still be evaluated so that Spark commits its streaming state.
            df.write.format("noop").mode("append").save()
            return
        batch_col = lit(batch_id).cast("bigint")
        if _is_snapshot(batch_id):
            history = self.history(batch_id)
            df = self._newest(history.unionByName(df.withColumn("_batch", batch_col)))
        target_dir = self._batch_folder(batch_id).next_version()
        observation = Observation()
        df = df.withColumn("_batch", batch_col).observe(
            observation, expr("count(1) AS n_rows")
        )
        df.write.parquet(target_dir.path)
        target_dir.write_text(_ROW_COUNT, str(observation.get["n_rows"]))

    def record(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``df`` and return a materialized copy, to avoid recomputing it downstream."""
        if _is_snapshot(batch_id) or self.has_batch(batch_id):
            # Can't read back: the batch directory holds a full snapshot or an earlier attempt.
            df = materialize(df)
            self.upsert(df, batch_id)
            return df
        self.upsert(df, batch_id)
        return self._scan([self._batch_folder(batch_id).latest_version()]).select(
            *df.columns
        )

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Add ``deltas`` to the stored counters and upsert the totals."""
        self.upsert(
            sum_by_key(self.keys, self.look_up(deltas, batch_id), deltas), batch_id
        )

    def _since_snapshot(self, before: int | None) -> list[Folder]:
        last_id = (self.n_batches() if before is None else before) - 1
        batch_ids = (
            range(last_id - last_id % SNAPSHOT_INTERVAL, last_id + 1)
            if last_id >= 0
            else ()
        )
        return [self._batch_folder(batch_id).latest_version() for batch_id in batch_ids]

    def _scan(self, batch_dirs: Sequence[Folder]) -> DataFrame:
        paths = [batch_dir.path for batch_dir in batch_dirs]
        return self.folder.spark.read.schema(f"{self.schema}, _batch bigint").parquet(
            *paths
        )

    def _row_count(self, batch_dir: Folder) -> int:
        # The count may be missing if the job stopped between writing the batch and recording it.
        stored_count = (
            batch_dir.read_text(_ROW_COUNT) if (batch_dir / _ROW_COUNT).exists() else ""
        )
        return int(stored_count) if stored_count else self._scan([batch_dir]).count()

    def _broadcast_pays(self, n_keys: int, before: int) -> bool:
        is_broadcastable = can_broadcast(self.folder.spark, n_keys)
        return is_broadcastable and n_keys * _ROWS_PER_BROADCAST_KEY <= self.n_rows(
            before
        )

    def _newest_in_key_order(self, history: DataFrame) -> DataFrame:
        """Like ``_newest``, but share the shuffle and sort with a sort-merge join on the keys."""
        latest_batch = F.max("_batch").over(Window.partitionBy(*self.keys))
        return (
            history.withColumn("_last", latest_batch)
            .filter("_batch = _last")
            .drop("_batch", "_last")
        )

    def _newest(self, history: DataFrame) -> DataFrame:
        value_cols = [
            name for name in history.columns if name not in (*self.keys, "_batch")
        ]
        if not value_cols:
            return history.select(*self.keys).distinct()
        latest_values = [
            expr(f"max_by({name}, _batch) AS {name}") for name in value_cols
        ]
        return history.groupBy(*self.keys).agg(*latest_values)
