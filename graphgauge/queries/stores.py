"""Queries that convert, inspect and update the block store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphgauge.jobs import maintain
from graphgauge.operators import audit
from graphgauge.operators.adjacency import format_adjacency_lines, select_vertices
from graphgauge.plans.scratch import scratch_folder
from graphgauge.queries import sql
from graphgauge.queries.tables import Tables
from graphgauge.sources import store as store_files
from graphgauge.sources.adjacency import TEXT

N_NEW_BLOCKS = 100


def _catalog_sql(vertices_cte: str = "lists") -> str:
    return f"""
catalog AS (
    SELECT block, count(id) AS n_vertices, coalesce(sum(degree), 0)::BIGINT AS n_entries,
        max(degree) AS max_degree, min(id) AS min_id, max(id) AS max_id
    FROM blocks LEFT JOIN {vertices_cte} USING (block) GROUP BY block
)"""


BLOCK_CATALOG_SQL = sql.with_ctes(
    sql.STORED_LISTS, sql.BLOCKS, _catalog_sql(), "SELECT * FROM catalog"
)


def block_catalog(spark: SparkSession, tables_path: str) -> DataFrame:
    """List the blocks that can be sampled, with their sizes."""
    return Tables(spark, tables_path).store().catalog()


IMPORT_BLOCK_STORE_SQL = sql.with_ctes(
    sql.STORED_LISTS,
    sql.BLOCKS,
    _catalog_sql(),
    f"""SELECT block, n_vertices, n_entries,
        (SELECT count(*) FROM block_lines WHERE {sql.BLOCK_NUMBER} = block) - n_vertices
            AS n_skipped,
        max_degree, min_id, max_id
    FROM catalog""",
)


def import_block_store(spark: SparkSession, tables_path: str) -> DataFrame:
    """Convert the text store to Parquet with an index and a catalog, and return the catalog."""
    tables = Tables(spark, tables_path)
    catalog = maintain.import_block_store(
        spark, tables.store_files(), tables.new_path("store")
    )
    return catalog.select(
        "block",
        "n_vertices",
        "n_entries",
        "n_skipped",
        "max_degree",
        "min_id",
        "max_id",
    )


REDEAL_BLOCK_STORE_SQL = sql.with_ctes(
    sql.STORED_LISTS,
    f"blocks AS (SELECT range::INTEGER AS block FROM range({N_NEW_BLOCKS}))",
    f"""dealt AS (
        SELECT id, degree,
            (row_number() OVER (ORDER BY md5('redeal:42:' || id)) - 1) % {N_NEW_BLOCKS} AS block
        FROM lists
    )""",
    _catalog_sql("dealt"),
    "SELECT * FROM catalog",
)


def redeal_block_store(spark: SparkSession, tables_path: str) -> DataFrame:
    """Repartition the store into 100 smaller blocks for cheaper path estimates; return the catalog."""
    tables = Tables(spark, tables_path)
    return maintain.repartition_store(
        tables.store(), tables.new_path("store"), N_NEW_BLOCKS
    ).catalog()


READ_BLOCKS_SQL = sql.with_ctes(sql.STORED_LISTS, "SELECT block, id, degree FROM lists")


def read_blocks(spark: SparkSession, tables_path: str) -> DataFrame:
    """Read the store's text files and return each vertex with its block and degree."""
    store = store_files.open_store(spark, Tables(spark, tables_path).store_files())
    return select_vertices(store.read_blocks()).select("block", "id", "degree")


WRITE_BLOCKS_SQL = sql.with_ctes(
    sql.STORED_LISTS,
    """SELECT block,
        concat(id, ':', string_agg(neighbor || '_' || label, ',' ORDER BY entry_no)) AS line
    FROM lists LEFT JOIN entries USING (id) GROUP BY block, id""",
)


def write_blocks(spark: SparkSession, tables_path: str) -> DataFrame:
    """Write the blocks as text with normalized ids and no malformed lines, and read them back."""
    store = Tables(spark, tables_path).store()
    folder = scratch_folder(spark, "blocks")
    store_files.write_blocks(store.read_blocks(), store.blocks, folder, TEXT)
    return store_files.TextStore(folder).read_blocks().select("block", "line")


READ_VERTEX_INDEX_SQL = sql.with_ctes(sql.INDEX_ENTRIES, "SELECT id, block FROM claims")


def read_vertex_index(spark: SparkSession, tables_path: str) -> DataFrame:
    """Load the vertex index text files as is, including stale entries."""
    path = Tables(spark, tables_path).text_files("index_lines")
    return store_files.read_vertex_index(spark, path)


WRITE_VERTEX_INDEX_SQL = sql.with_ctes(sql.STORED_LISTS, "SELECT id, block FROM lists")


def write_vertex_index(spark: SparkSession, tables_path: str) -> DataFrame:
    """Write a vertex index built only from the blocks, and read it back."""
    folder = scratch_folder(spark, "index")
    store_files.write_vertex_index(
        select_vertices(Tables(spark, tables_path).stored_lists()), folder
    )
    return store_files.read_vertex_index(spark, folder.path)


REPAIR_VERTEX_INDEX_SQL = sql.with_ctes(
    sql.STORED_LISTS,
    sql.INDEX_ENTRIES,
    """SELECT id, lists.block, count(claims.block) AS n_claims,
        CASE
            WHEN lists.block IS NULL THEN 'orphan'
            WHEN n_claims = 0 THEN 'missing'
            WHEN bool_or(claims.block <> lists.block) THEN 'misplaced'
            WHEN n_claims > 1 THEN 'repeated'
            ELSE 'ok'
        END AS status
    FROM lists FULL JOIN claims USING (id) GROUP BY id, lists.block""",
)


def repair_vertex_index(spark: SparkSession, tables_path: str) -> DataFrame:
    """Rebuild the vertex index and report each vertex's status in the old index."""
    tables = Tables(spark, tables_path)
    index = store_files.parse_index(tables.read("index_lines"))
    return maintain.repair_vertex_index(
        tables.stored_lists(), index, tables.new_path("index")
    )


BLOCK_LINK_MATRIX_SQL = sql.with_ctes(
    sql.STORED_LISTS,
    """SELECT own.block, coalesce(far.block, -1) AS neighbor_block, count(*) AS n_entries,
        count(DISTINCT neighbor) AS n_neighbors
    FROM lists own JOIN entries USING (id) LEFT JOIN lists far ON far.id = neighbor
    GROUP BY own.block, neighbor_block""",
)


def block_link_matrix(spark: SparkSession, tables_path: str) -> DataFrame:
    """Count adjacency entries per block pair, showing how many blocks a neighbor lookup reads."""
    return audit.block_link_matrix(Tables(spark, tables_path).stored_lists())


def merge_edge_changes(spark: SparkSession, tables_path: str) -> DataFrame:
    """Merge pending edge changes into a new store version and return its non-empty adjacency lists.

    ``old_block`` is null for a new vertex, which is assigned to a random block, and equals
    ``block`` otherwise.
    """
    tables = Tables(spark, tables_path)
    merged = maintain.merge_edge_changes(
        tables.read("edge_changes"), tables.store_copy()
    )
    old_blocks = tables.stored_lists().selectExpr("id", "block AS old_block")
    lines = format_adjacency_lines(
        merged.read_blocks().filter("degree > 0"), "block"
    ).join(old_blocks, "id", "left")
    return lines.select("id", "degree", "line", "old_block", "block")
