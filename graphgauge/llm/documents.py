"""Column expressions and join helpers shared by the operators."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    regexp_extract_all,
    spark_partition_id,
    when,
    xxhash64,
)

from graphgauge.plans.scratch import ScratchTable, save
from graphgauge.plans.skew import shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_COLUMNS = ["doc", "version"]
MAX_DOC_ID = (1 << 63) - 1

# Fraction of rows sampled to detect hot keys.
SAMPLE_FRACTION = 0.02
_HOT_KEYS_PER_PARTITION = 16
_ROWS_PER_FILE = 100_000


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def key_columns() -> list[Column]:
    """Return the ``doc, version`` key, which orders documents even with null or duplicate ids.

    The order is total. Rows have the same key when both their id and their text are equal.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)).alias("doc"),
        xxhash64(isnull("doc_id"), text_or_empty()).alias("version"),
    ]


def unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(name for n in count() if (name := f"_work{n}") not in existing_names)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of that name."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_as_struct(
    docs: DataFrame, other: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Join ``other`` on the document key, nested in one struct column to avoid name collisions."""
    doc, version = key_columns()
    condition = (doc == col(name)["doc"]) & (version == col(name)["version"])
    return docs.join(other.select(F.struct("*").alias(name)), condition, how)


def save_coalesced(
    df: DataFrame, input_rows: int, **aggregates: Column
) -> ScratchTable:
    """Save a narrow table, coalesced to a file count based on the core count and ``input_rows``.

    The shuffle partition count is sized for full texts and would write metadata as many tiny files.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return save(df.coalesce(max(n_cores, input_rows // _ROWS_PER_FILE)), **aggregates)


def filter_duplicate_keys(df: DataFrame, key: str, sample: DataFrame) -> DataFrame:
    """Return the rows whose 64-bit hash ``key`` occurs more than once, using a single shuffle.

    ``sample`` is a subset of ``df``. Its hot keys are known duplicates, so their rows need not be
    co-located and are salted to avoid skew. Any other key is a small fraction of one task's load.
    """
    max_hot_keys = _HOT_KEYS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    counts = sample.groupBy(key).agg(expr("count(1) AS _seen")).filter("_seen > 1")
    hot_keys = save(counts.orderBy(desc("_seen")).limit(max_hot_keys)).rows
    partition_key = when(isnull("_seen"), col(key)).otherwise(
        xxhash64(*df.columns, spark_partition_id())
    )
    return (
        df.join(broadcast(hot_keys), key, "left")
        .withColumn("_route", partition_key)
        .drop("_seen")
        .withColumn("_met", expr("count(1) OVER (PARTITION BY _route)"))
        .filter(f"_met > 1 OR _route <> {key}")
        .select(*df.columns)
    )
