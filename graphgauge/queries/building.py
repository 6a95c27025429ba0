"""Queries that build adjacency lists, chunks and random blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from graphgauge.functions.formats import format_entries
from graphgauge.jobs import prepare
from graphgauge.operators import adjacency, sampling
from graphgauge.operators.graph import drop_null_endpoints, edge_vertices
from graphgauge.plans.scratch import materialize
from graphgauge.queries import sql
from graphgauge.queries.tables import Tables
from graphgauge.sources import adjacency as adjacency_files

LISTS_PER_CHUNK = 1000
SMALL_CHUNK = 200
N_BLOCKS = 10


def _labelled_lists_sql(source_label: str, target_label: str) -> str:
    """Build the CTEs labelled(id, neighbor, side, item) and texts(id, line) from edges."""
    return f"""
    labelled AS (
        SELECT src AS id, dst AS neighbor, 0 AS side, concat(dst, '_{source_label}') AS item
        FROM edges
        UNION ALL SELECT dst, src, 1, concat(src, '_{target_label}') FROM edges
    ),
    texts AS (
        SELECT id, concat(id, ':', string_agg(item, ',' ORDER BY neighbor, side)) AS line
        FROM labelled GROUP BY id
    )"""


def _chunk_lines_sql(
    edges: str, labels: str, lists_per_chunk: int, columns: str
) -> str:
    return sql.with_ctes(
        edges,
        sql.END_DEGREES,
        sql.chunked(lists_per_chunk),
        _labelled_lists_sql(*labels),
        f"SELECT {columns} FROM chunked JOIN texts USING (id)",
    )


def _build_web_adjacency(tables: Tables, directed: int) -> DataFrame:
    adjacency_df = prepare.build_adjacency(
        tables.spark,
        tables.text_files("edge_lines"),
        tables.new_path("adjacency"),
        directed,
        LISTS_PER_CHUNK,
    )
    return adjacency_df.select("id", "chunk", "degree", "line")


BUILD_ADJACENCY_UNDIRECTED_SQL = _chunk_lines_sql(
    sql.WEB_EDGES, "uu", LISTS_PER_CHUNK, "id, chunk, degree, line"
)


def build_adjacency_undirected(spark: SparkSession, tables_path: str) -> DataFrame:
    """Run the adjacency job on the web graph's files, ignoring direction, and return its chunks."""
    return _build_web_adjacency(Tables(spark, tables_path), directed=0)


BUILD_ADJACENCY_DIRECTED_SQL = _chunk_lines_sql(
    sql.WEB_EDGES, "oi", LISTS_PER_CHUNK, "id, chunk, degree, line"
)


def build_adjacency_directed(spark: SparkSession, tables_path: str) -> DataFrame:
    """Run the adjacency job on the web graph's files, labelling out- and in-neighbours."""
    return _build_web_adjacency(Tables(spark, tables_path), directed=1)


def _road_segments_sql(labels: str) -> str:
    segment_size = adjacency.SEGMENT_SIZE
    return sql.with_ctes(
        sql.ROAD_EDGES,
        _labelled_lists_sql(*labels),
        """placed AS (
            SELECT *, count(*) OVER (PARTITION BY id) AS degree,
                row_number() OVER (PARTITION BY id ORDER BY neighbor, side) - 1 AS place
            FROM labelled
        )""",
        f"""SELECT id, degree, place // {segment_size} * {segment_size} AS start,
            string_agg(item, ',' ORDER BY place) AS entries
        FROM placed GROUP BY ALL""",
    )


UNDIRECTED_ADJACENCY_SQL = _road_segments_sql("uu")


def undirected_adjacency(spark: SparkSession, tables_path: str) -> DataFrame:
    """Build sorted adjacency lists, in bounded segments, from the typed road edge table."""
    adjacency_df = adjacency.undirected_adjacency(
        Tables(spark, tables_path).read("road_edges")
    )
    return adjacency_df.select(
        "id", "degree", "start", format_entries().alias("entries")
    )


DIRECTED_ADJACENCY_SQL = _road_segments_sql("oi")


def directed_adjacency(spark: SparkSession, tables_path: str) -> DataFrame:
    """Build the road network's adjacency lists in bounded segments, labelled by edge direction."""
    adjacency_df = adjacency.directed_adjacency(
        Tables(spark, tables_path).read("road_edges")
    )
    return adjacency_df.select(
        "id", "degree", "start", format_entries().alias("entries")
    )


CHUNK_ADJACENCY_SQL = sql.with_ctes(
    sql.WEB_EDGES,
    sql.END_DEGREES,
    sql.chunked(SMALL_CHUNK),
    "SELECT id, degree, chunk FROM chunked",
)


def chunk_adjacency(spark: SparkSession, tables_path: str) -> DataFrame:
    """Split the web graph's adjacency lists into chunks of 200 and return id, degree and chunk."""
    edges_df = materialize(Tables(spark, tables_path).web_edges().select("src", "dst"))
    return adjacency.select_vertices(
        adjacency.chunk_adjacency(edges_df, False, SMALL_CHUNK)
    )


WRITE_ADJACENCY_SQL = _chunk_lines_sql(
    sql.ROAD_EDGES,
    "uu",
    LISTS_PER_CHUNK,
    "printf('part-%05d', chunk) AS file_name, line",
)


def write_adjacency(spark: SparkSession, tables_path: str) -> DataFrame:
    """Export the road network as chunk text files and return the written lines."""
    tables = Tables(spark, tables_path)
    adjacency_df = adjacency.chunk_adjacency(
        tables.read("road_edges"), False, LISTS_PER_CHUNK
    )
    path = tables.new_path("chunks")
    adjacency_files.write_adjacency(adjacency_df, path)
    return adjacency_files.read_adjacency(spark, path).select("file_name", "line")


CHUNK_VERTICES_SQL = sql.with_ctes(
    sql.FOLLOW_EDGES,
    sql.END_DEGREES,
    sql.chunked(SMALL_CHUNK),
    "SELECT id, id_rank, chunk FROM chunked",
)


def chunk_vertices(spark: SparkSession, tables_path: str) -> DataFrame:
    """Dense-rank the social graph's accounts by id and split them into chunks of 200."""
    edges_df = drop_null_endpoints(Tables(spark, tables_path).read("follow_events"))
    return adjacency.chunk_vertices(edge_vertices(edges_df), SMALL_CHUNK)


HUB_ADJACENCY_SEGMENTS_SQL = sql.with_ctes(
    sql.FOLLOW_EDGES,
    _labelled_lists_sql("o", "i"),
    """placed AS (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY neighbor, side) - 1 AS place
        FROM labelled
    )""",
    """SELECT id, (place // 1000)::INTEGER AS segment_no, count(*)::INTEGER AS n_entries,
        string_agg(item, ',' ORDER BY place) AS entries
    FROM placed GROUP BY id, segment_no""",
)


def hub_adjacency_segments(spark: SparkSession, tables_path: str) -> DataFrame:
    """Split the social graph's directed adjacency lists into 1000-entry segments to handle hubs."""
    edges_df = materialize(Tables(spark, tables_path).follow_edges())
    segment_size = 1000
    return adjacency.directed_adjacency(edges_df, segment_size).select(
        "id",
        expr(f"int(start div {segment_size}) AS segment_no"),
        expr("size(neighbors) AS n_entries"),
        format_entries().alias("entries"),
    )


ASSIGN_BLOCKS_SQL = sql.with_ctes(
    sql.FOLLOW_EDGES,
    sql.END_DEGREES,
    sql.chunked(SMALL_CHUNK),
    sql.dealt(N_BLOCKS),
    "SELECT id, chunk, block FROM dealt",
)


def assign_blocks(spark: SparkSession, tables_path: str) -> DataFrame:
    """Split the social graph's accounts into ten random blocks, stratified by id range."""
    return sampling.assign_blocks(
        chunk_vertices(spark, tables_path).drop("id_rank"), N_BLOCKS
    )


BUILD_BLOCKS_SQL = sql.with_ctes(
    sql.CHUNK_LISTS,
    "chunked AS (SELECT *, file_name AS chunk FROM lists)",
    sql.dealt(N_BLOCKS),
    "SELECT id, file_name, degree, block FROM dealt",
)


def build_blocks(spark: SparkSession, tables_path: str) -> DataFrame:
    """Run the block job on the citation graph's chunk files and return the block assignments."""
    tables = Tables(spark, tables_path)
    assignments_df = prepare.build_blocks(
        spark, tables.text_files("adjacency_lines"), tables.new_path("store"), N_BLOCKS
    )
    return assignments_df.withColumnRenamed("chunk", "file_name")
