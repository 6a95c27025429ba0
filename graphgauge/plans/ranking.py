"""Ranks and running totals that avoid processing a whole table or hot key in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from graphgauge.plans.scratch import materialize
from graphgauge.plans.skew import HotKeys

# ``monotonically_increasing_id`` stores a row's position within its partition in the low 33 bits.
_POSITION_BITS = 33


def global_cumulative_window(*order_by: str | Column) -> WindowSpec:
    """Return an unpartitioned cumulative window, for small summary tables only.

    It runs in a single task. Callers have one row per block, month, distance, partition or distinct
    degree, and a graph of ``m`` edges has at most ``2 sqrt(m)`` distinct positive degrees.
    """
    return Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def global_rank(df: DataFrame, order_by: Sequence[str], rank_col: str) -> DataFrame:
    """Add each row's 0-based rank under ``order_by``, which must define a total order.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition sizes,
    one row per partition, are accumulated into offsets and broadcast.
    """
    numbered_df = materialize(
        df.orderBy(*order_by).withColumn("_serial", monotonically_increasing_id())
    ).withColumn("_range", shiftright("_serial", _POSITION_BITS))
    offset = F.sum("count").over(global_cumulative_window("_range")) - col("count")
    offsets_df = (
        numbered_df.groupBy("_range").count().select("_range", offset.alias("_earlier"))
    )
    rank = expr(f"_earlier + _serial - shiftleft(_range, {_POSITION_BITS})")
    return numbered_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, rank.alias(rank_col)
    )


def running_total(
    df: DataFrame, key: str, order_by: Sequence[str], weight: Column, hot_keys: HotKeys
) -> DataFrame:
    """Add ``before``, the exclusive running sum of ``weight`` per key, and ``total``, its full sum.

    With hot keys, ``df`` is scanned more than once, so it should be materialized.
    """
    if not hot_keys:
        return running_total_by_window(df, [key], order_by, weight)
    non_hot_df, hot_df = hot_keys.split(df, key)
    hot_totals_df = running_total_by_range(hot_df, key, order_by, weight)
    return running_total_by_window(non_hot_df, [key], order_by, weight).unionByName(
        hot_totals_df
    )


def running_total_by_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Compute ``running_total`` for groups small enough to sort in a single task."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns(
        {
            "before": F.sum(weight).over(cumulative) - weight,
            "total": F.sum(weight).over(unbounded),
        }
    )


def running_total_by_range(
    hot_df: DataFrame, key: str, order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Compute ``running_total`` for hot keys by summing each range partition separately."""
    partitioned_df = materialize(
        hot_df.repartitionByRange(key, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    # At most one row per hot key plus one per partition.
    sizes_df = partitioned_df.groupBy(key, "_range").agg(F.sum(weight).alias("_size"))
    offsets_df = running_total_by_window(
        sizes_df, [key], ["_range"], col("_size")
    ).selectExpr(key, "_range", "before AS _earlier", "total AS _total")
    return (
        running_total_by_window(partitioned_df, [key, "_range"], order_by, weight)
        .join(broadcast(offsets_df), [key, "_range"])
        .selectExpr(*hot_df.columns, "before + _earlier AS before", "_total AS total")
    )
