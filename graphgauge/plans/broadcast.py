"""Broadcast helpers guarded by a row-count limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr

from graphgauge.functions.bitsets import WORD_BITS
from graphgauge.plans.scratch import ScratchTable

BROADCAST_ROWS_SETTING = "spark.graphgauge.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

# With more ids per word, the Bloom filter's false positive rate would exceed 40%.
_MAX_IDS_PER_WORD = 32


def _broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


def can_broadcast(spark: SparkSession, n_rows: int) -> bool:
    """Return whether ``n_rows`` narrow rows are within the broadcast limit."""
    return n_rows <= _broadcast_row_limit(spark)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its known row count is within the limit."""
    return broadcast(df) if can_broadcast(df.sparkSession, n_rows) else df


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect a narrow, materialized table, or return ``None`` if it is too large to broadcast."""
    limit = _broadcast_row_limit(df.sparkSession)
    rows = df.take(limit + 1)
    return rows if len(rows) <= limit else None


def prefilter_by_ids(
    df: DataFrame, id_table: ScratchTable, id_col: str = "id"
) -> DataFrame:
    """Filter out rows whose ``id`` is not in ``id_table`` at scan time, ahead of a lookup join.

    An outer join cannot broadcast its preserved side, and would shuffle all of ``df``. A small id
    set is broadcast directly. A larger one is broadcast as a Bloom filter with one word per row,
    which allows false positives. If the set is too large for that, ``df`` is returned unfiltered.
    """
    limit = _broadcast_row_limit(df.sparkSession)
    ids_df = id_table.rows.select(id_col).toDF("id")
    if id_table.n_rows <= limit:
        return df.join(broadcast(ids_df), "id", "left_semi")
    if id_table.n_rows > limit * _MAX_IDS_PER_WORD:
        return df
    slot = f"pmod(xxhash64(id), {limit})"
    mask = " | ".join(
        f"shiftleft(1L, pmod(hash(id, {n}), {WORD_BITS}))" for n in (1, 2)
    )
    bloom_df = ids_df.groupBy(expr(f"{slot} AS _slot")).agg(
        expr(f"bit_or({mask}) AS _word")
    )
    might_contain = expr(f"{slot} = _slot AND (({mask}) & ~_word) = 0")
    return df.join(broadcast(bloom_df), might_contain, "left_semi")
