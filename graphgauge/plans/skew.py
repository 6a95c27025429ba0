"""Salted joins for tables that are skewed toward a few hot keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, as
they do when whole adjacency lists are joined by id. Most graph jobs join on vertex ids immediately
before or after grouping by them, so those joins salt hub vertices explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, count, desc, explode, lit

from graphgauge.plans.broadcast import can_broadcast
from graphgauge.plans.sizing import required_task_count
from graphgauge.sources.literals import literal_table

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
HOT_ROWS_SETTING = "spark.graphgauge.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000

# Maximum number of hot keys to salt per shuffle partition. Any key beyond this cap holds less than
# a sixteenth of one task's rows, regardless of cluster size.
_HOT_KEYS_PER_PARTITION = 16
_SALT_BUCKETS_PER_THRESHOLD = 4
# Salt buckets are hash-partitioned, so several per partition are needed for an even distribution.
_SALT_BUCKETS_PER_PARTITION = 8
_SAMPLED_ROWS_PER_HOT_KEY = 200


def hot_rows(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is considered hot."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured, uncoalesced shuffle partition count, or else default parallelism."""
    return int(
        spark.conf.get(PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )


class HotKeys:
    """The most frequent values of a key, and the number of salt buckets for each."""

    def __init__(self, bucket_counts: Mapping[Any, int] | None = None):
        self.pieces = dict(bucket_counts or {})

    @classmethod
    def from_counts(cls, counts_df: DataFrame, max_count: int | None = None) -> HotKeys:
        """Select hot keys from ``(key, row count)`` rows. A known ``max_count`` can avoid a job."""
        spark = counts_df.sparkSession
        threshold = hot_rows(spark)
        if max_count is not None and max_count < threshold:
            return cls()
        n_partitions = int(spark.conf.get(PARTITIONS_SETTING))
        top_keys = (
            counts_df.toDF("key", "n")
            .filter(f"key IS NOT NULL AND n >= {threshold}")
            .orderBy(desc("n"))
            .take(_HOT_KEYS_PER_PARTITION * n_partitions)
        )
        max_buckets = _SALT_BUCKETS_PER_PARTITION * n_partitions
        rows_per_bucket = threshold / _SALT_BUCKETS_PER_THRESHOLD
        return cls(
            {
                key: min(max_buckets, math.ceil(n / rows_per_bucket))
                for key, n in top_keys
            }
        )

    @classmethod
    def of(cls, df: DataFrame, *keys: str, n_rows: int | None = None) -> HotKeys:
        """Detect frequent values in the ``keys`` columns from a sample of the rows."""
        threshold = hot_rows(df.sparkSession)
        if n_rows is not None and n_rows < threshold:
            return cls()
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
        sample_df = (
            df.select(*keys).sample(fraction, seed=0).select(explode(array(*keys)))
        )
        return cls.from_counts(sample_df.groupBy("col").agg(count("*") / fraction))

    @classmethod
    def spreading(cls, spark: SparkSession, keys: Iterable[Any]) -> HotKeys:
        """Give each of a few known keys as many salt buckets as there are shuffle partitions."""
        return cls(dict.fromkeys(keys, shuffle_partitions(spark)))

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def _with_pieces(self, df: DataFrame, key: str, how: str) -> DataFrame:
        schema = f"_hot {dict(df.dtypes)[key]}, _pieces int"
        hot_keys_df = literal_table(df.sparkSession, self.pieces.items(), schema)
        return df.join(broadcast(hot_keys_df), col(key) == col("_hot"), how)

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with a non-hot or null key and rows with a hot key."""
        if not self:
            return df, df.limit(0)
        return self._with_pieces(df, key, "left_anti"), self._with_pieces(
            df, key, "left_semi"
        )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        key: str,
        how: str = "inner",
        also: Sequence[str] = (),
        n_few: int | None = None,
    ) -> DataFrame:
        """Inner- or left-join on ``key`` and the extra join keys in ``also``, salting hot keys.

        ``left`` is the skewed side: its hot-key rows are salted by a hash of their contents, and
        the matching rows of ``right`` are replicated to every salt bucket. If ``right`` is narrow
        and has at most ``n_few`` rows, it may be broadcast instead, so ``left`` is not shuffled.
        """
        if n_few is not None and can_broadcast(right.sparkSession, n_few):
            return left.join(broadcast(right), [*also, key], how)
        if not self:
            return left.join(right, [*also, key], how)
        salted_df, replicated_df = self.salt(left, right, key, "_salt")
        return salted_df.join(replicated_df, [*also, key, "_salt"], how).drop("_salt")

    def merge_join(
        self,
        left: DataFrame,
        right: DataFrame,
        key: str,
        n_rows: int,
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Run a salted inner sort-merge join with enough tasks for ``n_rows`` narrow rows."""
        join_keys = [*also, key]
        if self:
            (left, right), join_keys = self.salt(left, right, key, "_salt"), [
                *join_keys,
                "_salt",
            ]
        if n_tasks := required_task_count(left.sparkSession, n_rows):
            left = left.repartition(n_tasks, *join_keys)
            right = right.repartition(n_tasks, *join_keys)
        return left.join(right.hint("merge"), join_keys).drop("_salt")

    def sized_join(
        self,
        left: DataFrame,
        right: DataFrame,
        key: str,
        n_rows: int,
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Inner-join sides of about ``n_rows`` rows, choosing the strategy by rows, not bytes."""
        if can_broadcast(right.sparkSession, n_rows):
            return self.join(left, right, key, also=also, n_few=n_rows)
        return self.merge_join(left, right, key, n_rows, also)

    def salt(
        self, left: DataFrame, right: DataFrame, key: str, salt_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Add a salt column to both sides. Salt in both directions if a key is hot on both."""
        return self.scatter(left, key, salt_col), self.copy(right, key, salt_col)

    def scatter(
        self, df: DataFrame, key: str, salt_col: str, by: Sequence[str] = ()
    ) -> DataFrame:
        """Assign each row a salt bucket by hashing ``by``, or all non-array columns by default."""
        hash_cols = by or [
            column for column, dtype in df.dtypes if not dtype.startswith("array")
        ]
        return self._salted(
            df, key, salt_col, f"pmod(hash({', '.join(hash_cols)}), nvl(_pieces, 1))"
        )

    def copy(self, df: DataFrame, key: str, salt_col: str) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return self._salted(
            df, key, salt_col, "explode(sequence(0, nvl(_pieces, 1) - 1))"
        )

    def _salted(
        self, df: DataFrame, key: str, salt_col: str, salt_expr: str
    ) -> DataFrame:
        if not self:
            return df.withColumn(salt_col, lit(0))
        return self._with_pieces(df, key, "left").selectExpr(
            *df.columns, f"{salt_expr} AS {salt_col}"
        )
