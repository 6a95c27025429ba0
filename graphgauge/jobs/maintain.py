"""Block store maintenance: format conversion, repartitioning, index repair and change merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from graphgauge.functions.hashing import DEFAULT_SEED
from graphgauge.jobs.prepare import QUARANTINE
from graphgauge.operators.adjacency import ADJACENCY_COLUMNS, count_entries
from graphgauge.operators.audit import index_status
from graphgauge.operators.changes import apply_changes, filter_invalid_changes
from graphgauge.operators.sampling import assign_blocks_round_robin
from graphgauge.plans.scratch import scratch_scope
from graphgauge.plans.sizing import small_tasks
from graphgauge.sources.adjacency import PARQUET
from graphgauge.sources.files import Folder, build_once, new_output
from graphgauge.sources.store import (
    INDEX,
    BlockStore,
    LineStore,
    ParquetStore,
    open_store,
    write_store,
    write_vertex_index,
)


def import_block_store(
    spark: SparkSession, text_path: str, store_path: str
) -> DataFrame:
    """Convert a text store to Parquet, preserving each vertex's block assignment.

    Malformed lines are written to ``quarantine``. Returns the catalog with their per-block count
    as ``n_skipped``. The import is idempotent: a rerun reuses a completed import of the same files
    and restarts an interrupted one.
    """

    def convert_to_parquet(version_path: str) -> None:
        source = open_store(spark, text_path)
        if not isinstance(source, LineStore):
            raise ValueError(f"{text_path} is not a text store")
        with new_output(spark, version_path) as output:
            source.skipped_lines().write.parquet((output / QUARANTINE).path)
            write_store(source.read_blocks(), source.blocks, output)

    version = build_once(
        Folder(spark, store_path),
        Folder(spark, text_path).fingerprint(),
        convert_to_parquet,
    )
    skipped_df = spark.read.parquet((version / QUARANTINE).path)
    counts_df = skipped_df.groupBy("block").agg(expr("count(1) AS n_skipped"))
    return (
        ParquetStore(version)
        .catalog()
        .join(counts_df, "block", "left")
        .fillna(0, ["n_skipped"])
    )


def copy_store(store: BlockStore, output_path: str, file_format: str = PARQUET) -> None:
    """Copy a store of any format to a new Parquet or text store."""
    with new_output(store.spark, output_path) as output:
        write_store(store.read_blocks(), store.blocks, output, file_format)


def repartition_store(
    store: BlockStore, output_path: str, n_blocks: int, seed: int = DEFAULT_SEED
) -> ParquetStore:
    """Repartition a store's adjacency lists into a new store with ``n_blocks`` blocks.

    Blocks grow with every merge, but the path length estimator needs small blocks. The original
    edge list is not required.
    """
    lists = store.read_blocks().select(*ADJACENCY_COLUMNS)
    with new_output(store.spark, output_path) as output, scratch_scope():
        write_store(
            assign_blocks_round_robin(lists, n_blocks, seed), range(n_blocks), output
        )
    return ParquetStore(output)


def repair_vertex_index(
    lists: DataFrame, index: DataFrame, output_path: str
) -> DataFrame:
    """Rebuild the ``index`` from the adjacency lists and write a ``report`` on the old one."""
    spark = lists.sparkSession
    with new_output(spark, output_path) as output:
        index_status(lists, index).write.parquet((output / "report").path)
        report = spark.read.parquet((output / "report").path)
        write_vertex_index(report.filter("block IS NOT NULL"), output / INDEX)
        return report


def merge_edge_changes(
    changes: DataFrame, store_path: str, seed: int = DEFAULT_SEED
) -> ParquetStore:
    """Merge edge changes into a new version of a Parquet store and return that version.

    Readers only see the new version once it is complete, so an interrupted merge is safe. Invalid
    changes are written to the version's ``quarantine``.
    """
    spark = changes.sparkSession
    store = open_store(spark, store_path)
    if not isinstance(store, ParquetStore):
        raise ValueError(f"{store_path} is a text store; import it before merging")
    target = Folder(spark, store_path).next_version()
    with new_output(spark, target.path) as version, scratch_scope():
        filter_invalid_changes(changes).write.parquet((version / QUARANTINE).path)
        with small_tasks(spark, count_entries(store.read_blocks())):
            merged = apply_changes(store.read_blocks(), changes, store.blocks, seed)
            write_store(merged, store.blocks, version)
    return ParquetStore(version)
