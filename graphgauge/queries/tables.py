"""Input tables for the built-in queries, each stored at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from graphgauge.jobs.maintain import copy_store
from graphgauge.operators.adjacency import adjacency_to_arcs
from graphgauge.operators.graph import Graph, event_edges
from graphgauge.operators.neighborhood import Neighborhood
from graphgauge.operators.sampling import choose_random_blocks
from graphgauge.plans.broadcast import can_broadcast
from graphgauge.plans.scratch import scratch_folder
from graphgauge.plans.sizing import small_tasks
from graphgauge.sources.edge_list import parse_edges
from graphgauge.sources.schemas import CHANGES, EVENTS, LINES, NUMBERED_LINES
from graphgauge.sources.store import TableStore, parse_block_lines
from graphgauge.sources.text import restore_text_files

SCHEMAS = {
    # The edge log of a directed social graph.
    "follow_events": EVENTS,
    # Raw edge-list files of a directed web graph.
    "edge_lines": NUMBERED_LINES,
    # An undirected road network.
    "road_edges": "src bigint, dst bigint",
    # Adjacency chunk files of a directed citation graph.
    "adjacency_lines": NUMBERED_LINES,
    # The text block store of a collaboration graph: its blocks, folder listing and vertex index.
    "block_lines": LINES,
    "block_files": "file_name string",
    "index_lines": LINES,
    # Edge changes, vertex lookups and vertex pair queries against the store.
    "edge_changes": CHANGES,
    "vertex_requests": "request_id bigint, vertex_id bigint",
    "vertex_pairs": "pair_id bigint, src bigint, dst bigint, linked_later boolean",
    # Order line items.
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
}

# Default fraction of the store's blocks that the queries sample.
SAMPLE_RATIO = 0.2


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def _simple_graph(self, name: str, edges: DataFrame | None = None) -> Graph:
        """Build a simple graph from a table or its parsed ``edges``, sizing tasks by row count."""
        df = self.read(name)
        edges = df if edges is None else edges
        n_rows = df.count()
        with small_tasks(self.spark, n_rows):
            return Graph.simple(edges, in_order=not can_broadcast(self.spark, n_rows))

    def follow_edges(self) -> DataFrame:
        """Return one edge per follow event."""
        return event_edges(self.read("follow_events"))

    def follow_graph(self) -> Graph:
        return self._simple_graph("follow_events")

    def web_edges(self) -> DataFrame:
        return parse_edges(self.read("edge_lines"))

    def web_graph(self) -> Graph:
        return self._simple_graph("edge_lines", self.web_edges())

    def road_graph(self) -> Graph:
        return self._simple_graph("road_edges")

    def store(self) -> TableStore:
        return TableStore(self.read("block_lines"), self.read("block_files"))

    def stored_lists(self) -> DataFrame:
        return parse_block_lines(self.read("block_lines"))

    def core(self, ratio: float = SAMPLE_RATIO) -> DataFrame:
        """Return the sampled blocks' adjacency lists; empty if there are too few blocks to sample."""
        store = self.store()
        return store.read_blocks(choose_random_blocks(store.blocks, ratio))

    def neighborhood(self) -> Neighborhood:
        return Neighborhood.around(self.core(), self.stored_lists())

    def stored_graph(self) -> Graph:
        """Return the store as a simple graph; vertices are adjacent if either lists the other."""
        return Graph.simple(adjacency_to_arcs(self.stored_lists()), "id", "neighbor")

    def new_path(self, prefix: str) -> str:
        """Return the path of a new shared scratch folder for a job's output."""
        return scratch_folder(self.spark, prefix).path

    def text_files(self, name: str) -> str:
        """Restore a table of lines to a folder of text files, and return its path."""
        path = self.new_path(name)
        restore_text_files(self.read(name), path)
        return path

    def store_copy(self) -> str:
        """Write a Parquet copy of the store for a job to modify, and return its path."""
        path = self.new_path("store")
        copy_store(self.store(), path)
        return path

    def store_files(self) -> str:
        """Restore the store's text files, including empty blocks, and return the folder path."""
        folder = scratch_folder(self.spark, "block_files")
        self.store().unpack(folder)
        return folder.path
