"""Read and write edge lists as ``source target`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, stack, when

from graphgauge.functions import formats
from graphgauge.sources.text import number_lines, read_lines, materialize_scan


class MalformedLineError(ValueError):
    """Raised when a strict load finds a line that is not an edge, a comment or blank."""


def parse_edges(lines: DataFrame) -> DataFrame:
    """Filter to valid edge lines and replace ``line`` with ``src, dst``.

    Preserves direction, duplicates and self-loops. Supports streaming input.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    # Use a generator so endpoints are parsed once rather than again in every downstream filter.
    endpoints = stack(lit(1), formats.parse_edge_endpoints()).alias("ends")
    parsed = lines.filter(formats.is_edge_line()).select(*passthrough_cols, endpoints)
    return parsed.selectExpr(*passthrough_cols, "ends[0] AS src", "ends[1] AS dst")


def malformed_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(formats.is_malformed_edge_line())


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Read ``src, dst`` edges from a text file or a folder of text files."""
    return parse_edges(read_lines(spark, path)).select("src", "dst")


def load_edge_list(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse the files once into materialized edges and malformed ``file_name, line_no, line`` rows."""
    endpoints = when(formats.is_edge_line(), formats.parse_edge_endpoints())
    is_malformed = endpoints.isNull() & formats.is_malformed_edge_line()
    malformed_line = when(is_malformed, col("line"))
    scanned = materialize_scan(
        spark, path, src=endpoints[0], dst=endpoints[1], line=malformed_line
    )
    edges = scanned.filter("src IS NOT NULL").select("src", "dst")
    return edges, number_lines(scanned).filter("line IS NOT NULL").drop("src", "dst")


def raise_if_malformed(malformed: DataFrame) -> None:
    """Raise ``MalformedLineError`` for the first malformed line, if any."""
    truncated = malformed.selectExpr("file_name", "line_no", "left(line, 200) AS line")
    first = truncated.orderBy("file_name", "line_no").first()
    if first is not None:
        raise MalformedLineError(
            f"{first.file_name}:{first.line_no}: not an edge: {first.line!r}"
        )


def write_edge_list(
    edges: DataFrame, path: str, src: str = "src", dst: str = "dst"
) -> None:
    """Write one line per edge, repeated ``copies`` times if that column is present."""
    line_expr = f"concat({src}, ' ', {dst})"
    if "copies" in edges.columns:
        line_expr = f"explode(array_repeat({line_expr}, int(copies)))"
    edges.selectExpr(f"{line_expr} AS line").write.text(path)
