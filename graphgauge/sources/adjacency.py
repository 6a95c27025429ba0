"""Read and write adjacency chunks as ``id:neighbor_label,...`` text lines or as Parquet."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from graphgauge.functions import formats
from graphgauge.operators.adjacency import (
    ADJACENCY_COLUMNS,
    ADJACENCY_SCHEMA,
    format_adjacency_lines,
)
from graphgauge.plans.scratch import save
from graphgauge.plans.skew import HotKeys
from graphgauge.sources.text import (
    number_lines,
    read_lines,
    materialize_scan,
    write_lines,
)

TEXT = "text"
PARQUET = "parquet"
FILE_FORMATS = (TEXT, PARQUET)


def validate_format(file_format: str) -> None:
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"the format must be one of {FILE_FORMATS}, not {file_format!r}"
        )


def parse_lists(lines: DataFrame) -> DataFrame:
    """Filter to valid adjacency lines and add the parsed columns. Supports streaming input."""
    return lines.filter(formats.is_adjacency_line()).withColumns(
        formats.parse_adjacency_line()
    )


class ValidatedLines(NamedTuple):
    lists: DataFrame
    rejected: DataFrame


def validate_lines(lines: DataFrame) -> ValidatedLines:
    """Split numbered lines into one adjacency list per vertex and rejected rows with a ``reason``.

    Each vertex keeps its first valid line, ordered by ``file_name`` and ``line_no``. Later
    duplicates are rejected as ``repeated`` and invalid lines as ``malformed``. Only ids and line
    positions are shuffled to find the few vertices with duplicates.
    """
    return _split_valid_and_rejected(lines.withColumns(_header_columns()))


def load_adjacency(spark: SparkSession, path: str) -> ValidatedLines:
    """Like ``validate_lines`` for a folder of text files, which is scanned and validated once."""
    return _split_valid_and_rejected(
        number_lines(
            materialize_scan(spark, path, line=F.col("line"), **_header_columns())
        )
    )


def _header_columns() -> dict[str, Column]:
    """Return expressions for ``id`` (null for a malformed line) and ``degree``."""
    fields = formats.parse_adjacency_line()
    return {
        "id": when(formats.is_adjacency_line(), fields["id"]),
        "degree": fields["degree"],
    }


def _split_valid_and_rejected(lines: DataFrame) -> ValidatedLines:
    entry_cols = {
        name: col
        for name, col in formats.parse_adjacency_line().items()
        if name not in lines.columns
    }
    valid = lines.filter("id IS NOT NULL")
    position_expr = "struct(file_name, line_no)"
    duplicate_ids = save(
        valid.groupBy("id")
        .agg(expr("count(1) AS n_lines"), expr(f"min({position_expr}) AS first_place"))
        .filter("n_lines > 1"),
        most=F.max("n_lines"),
    )
    hot_keys = HotKeys.from_counts(
        duplicate_ids.rows.select("id", "n_lines"), duplicate_ids.measured["most"] or 0
    )
    joined = hot_keys.join(valid, duplicate_ids.rows.drop("n_lines"), "id", "left")
    deduplicated = joined.filter(
        f"first_place IS NULL OR first_place = {position_expr}"
    ).withColumns(entry_cols)
    source_cols = ["file_name", "line_no", "line"]
    malformed = lines.filter("id IS NULL").selectExpr(
        *source_cols, "'malformed' AS reason"
    )
    duplicates = joined.filter(f"first_place < {position_expr}").selectExpr(
        *source_cols, "'repeated' AS reason"
    )
    return ValidatedLines(
        deduplicated.drop("line", "first_place"), malformed.union(duplicates)
    )


def write_adjacency(adjacency: DataFrame, path: str, file_format: str = TEXT) -> None:
    """Write adjacency lists as one text file per chunk, sorted by id, or as one Parquet table."""
    validate_format(file_format)
    if file_format == PARQUET:
        adjacency.select(*ADJACENCY_COLUMNS, "chunk").write.parquet(path)
        return
    lines = format_adjacency_lines(adjacency, "chunk", together="chunk")
    with_file_name = lines.withColumn("file_name", formats.part_file_name("chunk"))
    write_lines(with_file_name.sortWithinPartitions("file_name", "id"), path)


def read_adjacency(
    spark: SparkSession, path: str, file_format: str = TEXT
) -> DataFrame:
    """Read adjacency lists written by ``write_adjacency``, including their ``chunk``.

    Use ``validate_lines`` instead for text that may contain malformed or duplicate lines.
    """
    validate_format(file_format)
    if file_format == PARQUET:
        return spark.read.schema(f"{ADJACENCY_SCHEMA}, chunk bigint").parquet(path)
    adjacency = parse_lists(read_lines(spark, path))
    return adjacency.withColumn("chunk", formats.file_number().cast("bigint"))
