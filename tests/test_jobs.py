"""Tests for batch job output, validation and failure recovery. The malformed lines are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PySparkException

from graphgauge import estimators
from graphgauge.jobs import maintain
from graphgauge.operators.adjacency import SEGMENT_SIZE, format_adjacency_lines
from graphgauge.sources import store as store_files
from graphgauge.sources.edge_list import read_edge_list, write_edge_list
from graphgauge.sources.literals import literal_table
from graphgauge.sources.schemas import CHANGES
from graphgauge.sources.store import open_store, read_vertex_index
from graphgauge.sources.text import read_numbered_lines
from tests.comparing import assert_rows
from tests.plain import write_files

RAW_EDGE_LIST = "# c\n1 2\n2 1\n\n3\t3 99\n1,2\n 2 4\n"
BLOCK_FILES = {
    "part-00000": "1:2_u,3_u\n4:3_u,9_u\n",
    "part-00001": "2:1_u,3_u\n5:6_\n",
    "part-00002": "3:1_u,2_u,4_u\n7:\n",
    "part-00003": "",
    "_SUCCESS": "",
}


@pytest.fixture
def edge_folder(tmp_path):
    return write_files(tmp_path / "edges", {"edges.txt": RAW_EDGE_LIST})


@pytest.fixture
def text_store(tmp_path):
    return write_files(tmp_path / "text", BLOCK_FILES)


def _read_stored_lines(spark, path):
    lines_df = format_adjacency_lines(
        open_store(spark, str(path)).read_blocks(), "block"
    )
    return sorted((row.line, row.block) for row in lines_df.collect())


def _raise_interrupted(*_args, **_options):
    raise InterruptedError


def test_edge_list_round_trip_preserves_duplicates(spark, tmp_path):
    edges_df = literal_table(
        spark, [(1, -2, 2), (3, 3, 1)], "src bigint, dst bigint, copies bigint"
    )
    write_edge_list(edges_df, str(tmp_path / "out"))
    assert_rows(
        read_edge_list(spark, str(tmp_path / "out")), [(1, -2), (1, -2), (3, 3)]
    )


def test_index_prunes_blocks_without_dropping_vertices(spark, text_store):
    store = open_store(spark, text_store)
    lookup_ids_df = spark.range(2, 4)

    def get_scanned_blocks(index_rows):
        index_df = literal_table(spark, index_rows, "id bigint, block int")
        return {
            row.block
            for row in estimators.read_lists_for_ids(
                store, lookup_ids_df, index_df
            ).collect()
        }

    assert get_scanned_blocks([(2, 1), (3, 2)]) == {1, 2}
    assert (
        get_scanned_blocks([(2, 1), (3, 0)])
        == get_scanned_blocks([(2, 1)])
        == {0, 1, 2}
    )


def test_import_recovers_from_interruption_without_data_loss(
    spark, text_store, tmp_path, monkeypatch
):
    path = tmp_path / "store"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store_files, "write_vertex_index", _raise_interrupted)
        maintain.import_block_store(spark, text_store, str(path))
    with pytest.raises(FileNotFoundError):
        open_store(spark, str(path))

    for _ in range(2):
        catalog_df = maintain.import_block_store(spark, text_store, str(path))
        counts_df = catalog_df.select("block", "n_vertices", "n_skipped")
        assert_rows(counts_df, [(0, 2, 0), (1, 1, 1), (2, 2, 0), (3, 0, 0)])
    assert sorted(child.name for child in path.iterdir()) == ["v00001", "v00002"]

    maintain.copy_store(open_store(spark, str(path)), str(tmp_path / "export"), "text")
    assert (
        _read_stored_lines(spark, path)
        == _read_stored_lines(spark, tmp_path / "export")
        == _read_stored_lines(spark, text_store)
    )
    assert open_store(spark, str(tmp_path / "export")).blocks == [0, 1, 2, 3]


def test_open_store_reads_latest_imported_version(spark, text_store, tmp_path):
    other_store = write_files(tmp_path / "other", {"0": "8:9_u\n"})
    path = str(tmp_path / "store")
    for source in (text_store, other_store, text_store):
        maintain.import_block_store(spark, source, path)
        assert _read_stored_lines(spark, path) == _read_stored_lines(spark, source)


def test_spark_part_files_are_read_as_blocks(spark, tmp_path):
    lines = [("1:2_u,3_u",), ("2:1_u,3_u",), ("3:1_u,2_u",)]
    literal_table(spark, lines, "line string").write.text(f"{tmp_path}/store")
    estimates = estimators.estimate_all(open_store(spark, f"{tmp_path}/store"), 1.0)
    assert (
        estimates["clustering"].summary.items()
        >= {"n_sampled": 3, "global_clustering": 1}.items()
    )
    assert_rows(estimates["path_lengths"].distribution, [(1, 1.0)])


@pytest.mark.parametrize("name", ["notes.txt", "part-20250101120000"])
def test_file_name_without_block_number_raises(spark, tmp_path, name):
    with pytest.raises(ValueError, match="does not name a block"):
        open_store(spark, write_files(tmp_path, {name: "1:\n"}))
    with pytest.raises(PySparkException, match="does not name a block"):
        store_files.parse_block_lines(
            read_numbered_lines(spark, str(tmp_path))
        ).collect()


def test_merge_sorts_adjacency_lists_across_segments(spark, tmp_path):
    sorted_neighbors = list(range(10, 10 + 3 * SEGMENT_SIZE))
    adjacency_lists = {
        1: sorted_neighbors,
        2: sorted_neighbors[SEGMENT_SIZE:] + sorted_neighbors[:SEGMENT_SIZE],
        3: sorted_neighbors[:-2] + sorted_neighbors[:-3:-1],
    }

    def format_line(vertex, neighbors):
        return f"{vertex}:{','.join(f'{neighbor}_u' for neighbor in neighbors)}"

    source_path = write_files(
        tmp_path / "text",
        {"0": "\n".join(format_line(*item) for item in adjacency_lists.items())},
    )
    maintain.import_block_store(spark, source_path, f"{tmp_path}/store")
    maintain.merge_edge_changes(_make_changes_df(spark), f"{tmp_path}/store")
    assert _read_stored_lines(spark, tmp_path / "store") == [
        (format_line(v, sorted_neighbors), 0) for v in adjacency_lists
    ]


def test_repartitioned_block_sizes_differ_by_at_most_one(spark, tmp_path):
    files = {
        str(block): "".join(f"{9 * block + n}:\n" for n in range(9))
        for block in range(12)
    }
    store = open_store(spark, write_files(tmp_path / "text", files))
    catalog_df = maintain.repartition_store(store, f"{tmp_path}/redealt", 25).catalog()
    assert_rows(catalog_df.groupBy("n_vertices").count(), [(4, 17), (5, 8)])


def test_index_repair_writes_each_stored_vertex_once(spark, text_store, tmp_path):
    stale_index_path = write_files(tmp_path / "index", {"part-00000": "1\n1\n2\n8\n\n"})
    adjacency_df = open_store(spark, text_store).read_blocks()
    maintain.repair_vertex_index(
        adjacency_df, read_vertex_index(spark, stale_index_path), str(tmp_path / "out")
    )
    repaired_df = read_vertex_index(spark, str(tmp_path / "out" / "index"))
    assert_rows(repaired_df, [(1, 0), (2, 1), (3, 2), (4, 0), (7, 2)])


def _make_changes_df(spark, *changes):
    rows = [(seq, *change, "2025-01-01T00:00:00") for seq, change in enumerate(changes)]
    return literal_table(spark, rows, CHANGES)


def test_merge_is_atomic_and_idempotent(spark, text_store, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    changes_df = _make_changes_df(
        spark, (4, 3, "remove"), (9, 4, "remove"), (8, 1, "add"), (1, 2, "drop")
    )
    with pytest.raises(ValueError, match="import it"):
        maintain.merge_edge_changes(changes_df, text_store)
    maintain.import_block_store(spark, text_store, path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store_files, "write_vertex_index", _raise_interrupted)
        maintain.merge_edge_changes(changes_df, path)
    assert _read_stored_lines(spark, path) == _read_stored_lines(spark, text_store)

    merged_store = maintain.merge_edge_changes(changes_df, path)
    merged_lines = _read_stored_lines(spark, path)
    assert [line for line, _ in merged_lines] == [
        "1:2_u,3_u,8_u",
        "2:1_u,3_u",
        "3:1_u,2_u",
        "7:",
        "8:1_u",
    ]
    index_df = read_vertex_index(spark, (merged_store.folder / "index").path)
    assert_rows(index_df, [(int(line[0]), block) for line, block in merged_lines])
    rejected_df = spark.read.parquet((merged_store.folder / "quarantine").path)
    assert_rows(rejected_df.select("op", "reason"), [("drop", "unknown_op")])

    maintain.merge_edge_changes(changes_df, path)
    assert _read_stored_lines(spark, path) == merged_lines
