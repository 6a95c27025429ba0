"""Block store readers and writers.

A store is a directory containing independently readable ``blocks`` and the vertex ``index``. The
native format is Parquet, which adds a ``catalog`` of block sizes. In the text format, the blocks
and the index each have one file per block. A merge writes a new numbered version and leaves the
existing data unchanged.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, expr

from graphgauge.functions import formats
from graphgauge.functions.hashing import DEFAULT_SEED
from graphgauge.operators import sampling
from graphgauge.operators.adjacency import (
    ADJACENCY_COLUMNS,
    ADJACENCY_SCHEMA,
    split_into_segments,
    format_adjacency_lines,
    select_vertices,
)
from graphgauge.plans.concurrency import run_concurrently
from graphgauge.sources import text
from graphgauge.sources.adjacency import PARQUET, TEXT, validate_format, parse_lists
from graphgauge.sources.files import SUCCESS_MARKER, Folder
from graphgauge.sources.literals import literal_table

BLOCKS = "blocks"
INDEX = "index"
CATALOG = "catalog"


class BlockStore(ABC):
    """A graph's adjacency lists, randomly partitioned into blocks."""

    def __init__(self, spark: SparkSession, blocks: Iterable[int]):
        self.spark = spark
        self.blocks = sorted(blocks)

    @abstractmethod
    def read_blocks(self, blocks: Sequence[int] | None = None) -> DataFrame:
        """Read adjacency lists, scanning only the given blocks (all by default)."""

    def block_table(self) -> DataFrame:
        """Return one ``block`` row per block, including empty blocks."""
        return _block_table(self.spark, self.blocks)

    def catalog(self) -> DataFrame:
        """Return the size of each block."""
        return sampling.block_catalog(self.block_table(), self.read_blocks())

    def count_vertices(self) -> int:
        return select_vertices(self.read_blocks()).count()

    def sample_blocks(self, ratio: float, seed: int = DEFAULT_SEED) -> list[int]:
        return sampling.sample_blocks(self.blocks, ratio, seed)

    def sample_vertices(self, ratio: float, seed: int = DEFAULT_SEED) -> DataFrame:
        """Return the complete adjacency lists from a random sample of blocks."""
        return self.read_blocks(self.sample_blocks(ratio, seed))


class ParquetStore(BlockStore):
    """The native Parquet store. Sizes come from its catalog, without scanning the blocks."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._sizes = dict(self.catalog().select("block", "n_vertices").collect())
        super().__init__(folder.spark, self._sizes)

    @cached_property
    def _lists(self) -> DataFrame:
        return _read_parquet_blocks(self.folder / BLOCKS)

    def read_blocks(self, blocks: Sequence[int] | None = None) -> DataFrame:
        if blocks is None:
            return self._lists
        # Pass explicit partition directories so that Spark skips file listing for other blocks.
        non_empty_blocks = [block for block in blocks if self._sizes[block]]
        return _read_parquet_blocks(self.folder / BLOCKS, non_empty_blocks)

    def catalog(self) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / CATALOG).path)

    def count_vertices(self) -> int:
        return sum(self._sizes.values())


class LineStore(BlockStore):
    """A store of adjacency-list text lines, with block numbers parsed from the file names."""

    def __init__(self, spark: SparkSession, file_names: Iterable[str]):
        self.file_names: dict[int, str] = {}
        for name in file_names:
            if (
                self.file_names.setdefault(formats.parse_block_number(name), name)
                != name
            ):
                raise ValueError(f"{name!r} does not name a block of its own")
        super().__init__(spark, self.file_names)

    @abstractmethod
    def _read_files(self, names: Sequence[str] | None) -> DataFrame:
        """Read ``file_name, line`` from the given files, or from all files if ``names`` is None."""

    def read_blocks(self, blocks: Sequence[int] | None = None) -> DataFrame:
        names = None if blocks is None else [self.file_names[block] for block in blocks]
        return parse_block_lines(self._read_files(names))

    def skipped_lines(self) -> DataFrame:
        """Return ``file_name, line, block`` for lines that are not valid adjacency lists."""
        skipped = self._read_files(None).filter(~formats.is_adjacency_line())
        return skipped.withColumn("block", formats.block_number())


class TextStore(LineStore):
    """A store backed by a directory with one text file per block."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._paths = text.list_files(folder)
        super().__init__(folder.spark, self._paths)

    def _read_files(self, names: Sequence[str] | None) -> DataFrame:
        if names is None:
            return self._lines
        return text.read_lines(self.spark, [self._paths[name] for name in names])

    @cached_property
    def _lines(self) -> DataFrame:
        return text.read_lines(self.spark, self.folder.path)


class TableStore(LineStore):
    """A text store loaded into two tables: its lines and its directory listing."""

    def __init__(self, lines: DataFrame, listing: DataFrame):
        self._lines = lines.select("file_name", "line")
        files = listing.filter(col("file_name") != SUCCESS_MARKER).select("file_name")
        super().__init__(lines.sparkSession, [name for (name,) in files.collect()])

    def _read_files(self, names: Sequence[str] | None) -> DataFrame:
        return (
            self._lines
            if names is None
            else self._lines.filter(col("file_name").isin(names))
        )

    def unpack(self, folder: Folder, counting: bool = False) -> int | None:
        """Write the store back to text files, optionally counting vertices in the same pass."""
        observation = Observation()
        vertex_count = count_if(formats.is_adjacency_line()).alias("n")
        lines = (
            self._lines.observe(observation, vertex_count) if counting else self._lines
        )
        text.restore_text_files(lines, folder.path)
        text.add_empty_files(folder, list(self.file_names.values()))
        if not counting:
            return None
        # Spark prunes an empty stage from the plan, which also drops its observed metric.
        return 0 if self._lines.isEmpty() else observation.get["n"]


def open_store(spark: SparkSession, path: str) -> BlockStore:
    """Open the latest complete version of a store, or a plain directory of block text files."""
    root = Folder(spark, path)
    folder = root.latest_version() or root
    names = folder.names()
    if BLOCKS in names and SUCCESS_MARKER in names:
        return ParquetStore(folder) if CATALOG in names else TextStore(folder / BLOCKS)
    if not names or BLOCKS in names or folder.versions():
        raise FileNotFoundError(f"no complete block store in {path}")
    return TextStore(folder)


def write_store(
    adjacency: DataFrame,
    blocks: Sequence[int],
    folder: Folder,
    file_format: str = PARQUET,
) -> None:
    """Write a store, deriving its index and catalog from the written blocks for consistency."""
    write_blocks(adjacency, blocks, folder / BLOCKS, file_format)
    if file_format == TEXT:
        write_vertex_index(
            TextStore(folder / BLOCKS).read_blocks(), folder / INDEX, TEXT
        )
        return
    written_blocks = _read_parquet_blocks(folder / BLOCKS)
    catalog = sampling.block_catalog(_block_table(folder.spark, blocks), written_blocks)
    run_concurrently(
        folder.spark,
        lambda: catalog.write.parquet((folder / CATALOG).path),
        lambda: write_vertex_index(select_vertices(written_blocks), folder / INDEX),
    )


def write_blocks(
    adjacency: DataFrame,
    blocks: Sequence[int],
    folder: Folder,
    file_format: str = PARQUET,
) -> None:
    """Write each block to its own partition directory.

    Adjacency lists that were read from a store or just assigned to blocks are already partitioned
    by block, so Parquet is written without a shuffle. Pass any other input through
    ``sampling.repartition_by_block`` first.
    """
    validate_format(file_format)
    if file_format == TEXT:
        _write_per_block(format_adjacency_lines(adjacency, "block"), folder)
        text.add_empty_files(
            folder, [formats.PART_FILE_FORMAT % block for block in blocks]
        )
        return
    segments = split_into_segments(adjacency.select(*ADJACENCY_COLUMNS, "block"))
    sorted_segments = segments.sortWithinPartitions("block", "start", "id")
    sorted_segments.write.partitionBy("block").parquet(folder.path)


def write_vertex_index(
    vertices: DataFrame, folder: Folder, file_format: str = PARQUET
) -> None:
    """Write the index that maps each vertex to its block."""
    validate_format(file_format)
    index = vertices.select("id", "block")
    if file_format == TEXT:
        _write_per_block(index.selectExpr("*", "string(id) AS line"), folder)
    else:
        index.write.parquet(folder.path)


def read_vertex_index(spark: SparkSession, path: str) -> DataFrame:
    """Read ``id, block`` from a Parquet or text index.

    A stale index may contain duplicate ids or map an id to the wrong block.
    """
    if any(name.endswith(".parquet") for name in Folder(spark, path).names()):
        return spark.read.schema("id bigint, block int").parquet(path)
    return parse_index(text.read_lines(spark, path))


def parse_block_lines(lines: DataFrame) -> DataFrame:
    """Parse stored adjacency lists, keeping the raw ``line`` and skipping malformed lines."""
    return (
        parse_lists(lines).withColumn("block", formats.block_number()).drop("file_name")
    )


def parse_index(lines: DataFrame) -> DataFrame:
    """Parse ``id, block`` from the lines that contain only a vertex id."""
    return lines.filter(formats.is_index_line()).select(
        expr("try_cast(line AS bigint) AS id"), formats.block_number().alias("block")
    )


def _block_table(spark: SparkSession, blocks: Sequence[int]) -> DataFrame:
    return literal_table(spark, [(block,) for block in blocks], "block int")


def _read_parquet_blocks(
    folder: Folder, blocks: Sequence[int] | None = None
) -> DataFrame:
    input_dirs = (
        [folder] if blocks is None else [folder / f"block={block}" for block in blocks]
    )
    reader = folder.spark.read.schema(f"{ADJACENCY_SCHEMA}, block int").option(
        "basePath", folder.path
    )
    return reader.parquet(*(input_dir.path for input_dir in input_dirs))


def _write_per_block(lines: DataFrame, folder: Folder) -> None:
    file_lines = lines.withColumn("file_name", formats.part_file_name("block"))
    rebalanced = file_lines.hint("rebalance", "file_name").sortWithinPartitions(
        "file_name", "id"
    )
    text.write_lines(rebalanced, folder.path)
