"""Aggregation of counts across multiple DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum every non-key column per key, treating missing columns as 0.

    Unlike aggregating each input and joining the results, this takes a single shuffle, and hot keys
    are partially aggregated before it.
    """
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    value_cols = [name for name in union_df.columns if name not in keys]
    return union_df.groupBy(*keys).agg(
        *(expr(f"coalesce(sum({c}), 0) AS {c}") for c in value_cols)
    )
