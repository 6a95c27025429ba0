"""Read and write text directories as ``file_name, line`` tables, optionally with ``line_no``.

A *file* is either a regular file in the directory or a ``file_name=<name>`` partition directory of
part files. The latter lets Spark write under a chosen name and split a large file across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, xxhash64

from graphgauge.plans.broadcast import broadcast_if_small
from graphgauge.plans.scratch import materialize, save
from graphgauge.plans.skew import shuffle_partitions
from graphgauge.sources.files import Folder

_NAME_PREFIX = "file_name="
_SPLITS_PER_PART = 16
_POSITION_COLUMNS = ("_path", "_first_byte", "_serial")


def _file_name(path: str) -> Column:
    """Extract the file name from a URI.

    Regular file names are URL-encoded once, and partition directory names twice.
    """

    def url_decode(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    parent = f"substring_index(substring_index({path}, '/', -2), '/', 1)"
    partition_value = url_decode(
        url_decode(f"substr({parent}, {len(_NAME_PREFIX) + 1})")
    )
    base_name = url_decode(f"substring_index({path}, '/', -1)")
    name = f"if(startswith({parent}, '{_NAME_PREFIX}'), {partition_value}, {base_name})"
    return F.expr(name).alias("file_name")


def with_file_name(text_df: DataFrame) -> DataFrame:
    """Select ``file_name, line`` from a batch or streaming text scan."""
    return text_df.select(_file_name("_metadata.file_path"), col("value").alias("line"))


def _scan(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    path_list = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(path_list, recursiveFileLookup=True)


def list_files(folder: Folder) -> dict[str, str]:
    """Map each file name to its path, including empty files and excluding hidden ones."""
    paths = {}
    for child in folder.names():
        if child.startswith(_NAME_PREFIX):
            paths[unquote(child.removeprefix(_NAME_PREFIX))] = (folder / child).path
        elif not child.startswith(("_", ".")):
            paths[child] = (folder / child).path
    return paths


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read ``file_name, line`` from the given directories or files."""
    return with_file_name(_scan(spark, paths))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name, line_no, line``, with line numbers starting at 1 in each file."""
    return number_lines(materialize_scan(spark, path, line=col("line")))


def materialize_scan(spark: SparkSession, path: str, **columns: Column) -> DataFrame:
    """Materialize columns derived from ``line``, plus the position columns for ``number_lines``."""
    lines = _scan(spark, path).selectExpr(
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS _first_byte",
        "monotonically_increasing_id() AS _serial",
        "value AS line",
    )
    derived_cols = [value.alias(name) for name, value in columns.items()]
    return materialize(
        lines.select(*_POSITION_COLUMNS, *derived_cols), repetitive=["_path"]
    )


def number_lines(scan_df: DataFrame) -> DataFrame:
    """Prepend ``file_name`` and ``line_no`` to the derived columns of a materialized scan.

    The input must be the unfiltered result of ``materialize_scan``. Files are read in parallel
    splits, so a line's number is its position in its split plus the line counts of the preceding
    splits. Both come from the same scan, so they are consistent however Spark splits the files.
    """
    split_cols = ["_path", "_first_byte"]
    split_key = xxhash64(*split_cols).alias("_split")
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy(*split_cols)
    )
    split_offsets = save(
        scan_df.groupBy(*split_cols)
        .agg(F.expr("max(_serial) AS last_serial"), F.expr("count(1) AS n_lines"))
        .select("*", _file_name("_path"))
        .select(
            split_key,
            "file_name",
            (cumulative_lines - col("last_serial")).alias("_shift"),
        )
    )
    return (
        scan_df.select("*", split_key)
        .join(broadcast_if_small(split_offsets.rows, split_offsets.n_rows), "_split")
        .selectExpr(
            "file_name",
            "_serial + _shift AS line_no",
            *scan_df.drop(*_POSITION_COLUMNS).columns,
        )
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write lines partitioned by ``file_name``, preserving input partitioning and row order."""
    lines.select("file_name", "line").write.partitionBy("file_name").text(path)


def add_empty_files(folder: Folder, file_names: Sequence[str]) -> None:
    """Create an empty partition directory for each file that had no lines written."""
    for name in set(file_names) - set(list_files(folder)):
        (folder / f"{_NAME_PREFIX}{name}").create()


def restore_text_files(lines: DataFrame, path: str) -> None:
    """Recreate the directory of text files that a table of lines was loaded from.

    Without a ``line_no`` column there is no order to restore, so lines are only repartitioned by
    file, combining a bounded number of input splits at a time.
    """
    n_partitions = shuffle_partitions(lines.sparkSession)
    if "line_no" not in lines.columns:
        split_group = floor(spark_partition_id() / _SPLITS_PER_PART)
        write_lines(lines.repartition(n_partitions, "file_name", split_group), path)
        return
    sort_cols = ["file_name", "line_no"]
    range_partitioned = lines.repartitionByRange(n_partitions, *sort_cols)
    write_lines(range_partitioned.sortWithinPartitions(*sort_cols), path)
