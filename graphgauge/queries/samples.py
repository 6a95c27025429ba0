"""Queries that sample the block store and look up the neighbourhood of a sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr

from graphgauge.operators import joint_degree, neighborhood, sampling
from graphgauge.operators.adjacency import select_vertices
from graphgauge.operators.graph import to_symmetric_arcs, add_canonical_endpoints
from graphgauge.plans.scratch import save
from graphgauge.plans.skew import HotKeys
from graphgauge.queries import sql
from graphgauge.queries.tables import SAMPLE_RATIO, Tables
from graphgauge.sources.store import parse_index

EXTRACT_RATIO = 0.29

SAMPLE_BLOCKS_SQL = sql.with_ctes(
    sql.sampled_store(SAMPLE_RATIO),
    "SELECT block, count(id) AS n_vertices FROM sampled LEFT JOIN core USING (block) GROUP BY ALL",
)


def sample_blocks(spark: SparkSession, tables_path: str) -> DataFrame:
    """Return the 20% block sample used by the estimators, with each block's vertex count."""
    store = Tables(spark, tables_path).store()
    sampled_blocks = sampling.choose_random_blocks(store.blocks, SAMPLE_RATIO)
    blocks_df = store.block_table().filter(col("block").isin(sampled_blocks))
    return sampling.block_catalog(blocks_df, store.read_blocks(sampled_blocks)).select(
        "block", "n_vertices"
    )


SAMPLE_VERTICES_SQL = sql.with_ctes(
    sql.sampled_store(EXTRACT_RATIO), "SELECT id, block, degree, line FROM core"
)


def sample_vertices(spark: SparkSession, tables_path: str) -> DataFrame:
    """Return the full adjacency lists from a 29% block sample, without reading other blocks."""
    core_df = Tables(spark, tables_path).store().sample_vertices(EXTRACT_RATIO)
    return core_df.select("id", "block", "degree", "line")


SAMPLE_EDGES_SQL = sql.with_ctes(
    sql.sampled_store(SAMPLE_RATIO),
    sql.EDGE_SAMPLES,
    """SELECT id, least(id, neighbor) AS low_id, greatest(id, neighbor) AS high_id, x, y,
        probability, 1 / probability AS weight
    FROM draws""",
)


def sample_edges(spark: SparkSession, tables_path: str) -> DataFrame:
    """Return one random edge per sampled vertex, with endpoint degrees, probability and weight."""
    store = Tables(spark, tables_path).store()
    sampled_blocks = sampling.choose_random_blocks(store.blocks, SAMPLE_RATIO)
    vertices = save(
        select_vertices(store.read_blocks()).select("id", "block", "degree"),
        coverage=avg(col("block").isin(sampled_blocks).cast("int")),
    )
    coverage = vertices.measured["coverage"] or 1.0
    sampled_edges = save(
        sampling.sample_edges(store.read_blocks(sampled_blocks), coverage=coverage)
    )
    hot_keys = HotKeys.of(sampled_edges.rows, "neighbor", n_rows=sampled_edges.n_rows)
    pairs = joint_degree.edge_degree_pairs(sampled_edges.rows, vertices.rows, hot_keys)
    return add_canonical_endpoints(pairs, "id", "neighbor").select(
        "id", "low_id", "high_id", "x", "y", "probability", "weight"
    )


LOCATE_BLOCKS_SQL = sql.with_ctes(
    sql.INDEX_ENTRIES,
    """SELECT request_id, coalesce(claims.block, -1) AS block,
        count(DISTINCT vertex_id) AS n_vertices
    FROM vertex_requests LEFT JOIN claims ON id = vertex_id
    WHERE vertex_id IS NOT NULL GROUP BY ALL""",
)


def locate_blocks(spark: SparkSession, tables_path: str) -> DataFrame:
    """Look up each request's blocks in the index; unindexed ids are counted under block -1."""
    tables = Tables(spark, tables_path)
    requests_df = tables.read("vertex_requests").withColumnRenamed("vertex_id", "id")
    return neighborhood.locate_blocks(
        requests_df, parse_index(tables.read("index_lines")), "request_id"
    )


FETCH_ADJACENCY_SQL = sql.with_ctes(
    sql.STORED_LISTS,
    """SELECT vertex_id, count(DISTINCT request_id) AS n_requests, block, degree, line
    FROM vertex_requests LEFT JOIN lists ON id = vertex_id
    WHERE vertex_id IS NOT NULL GROUP BY ALL""",
)


def fetch_adjacency(spark: SparkSession, tables_path: str) -> DataFrame:
    """Fetch the requested vertices' adjacency lists, with nulls for vertices not in the store."""
    tables = Tables(spark, tables_path)
    request_counts = (
        tables.read("vertex_requests")
        .filter("vertex_id IS NOT NULL")
        .groupBy(col("vertex_id").alias("id"))
        .agg(expr("count(DISTINCT request_id) AS n_requests"))
    )
    adjacency_df = neighborhood.fetch_adjacency(request_counts, tables.stored_lists())
    return adjacency_df.selectExpr(
        "id AS vertex_id", "n_requests", "block", "degree", "line"
    )


BOUNDARY_VERTICES_SQL = sql.with_ctes(
    sql.WHOLE_STORE,
    sql.BOUNDARY,
    """SELECT boundary.block, id, lists.block AS home_block, n_core_neighbors
    FROM boundary LEFT JOIN lists USING (id)""",
)


def boundary_vertices(spark: SparkSession, tables_path: str) -> DataFrame:
    """Return each block's boundary vertices (external neighbours) and the block storing each."""
    adjacency_df = Tables(spark, tables_path).stored_lists()
    vertex_blocks = select_vertices(adjacency_df).selectExpr(
        "id", "block AS home_block"
    )
    boundary_df = neighborhood.boundary_vertices(adjacency_df, "block").join(
        vertex_blocks, "id", "left"
    )
    return boundary_df.select("block", "id", "home_block", "n_core_neighbors")


CLOSED_NEIGHBORHOOD_SQL = sql.with_ctes(
    sql.sampled_store(SAMPLE_RATIO),
    "members AS (SELECT id FROM core UNION SELECT neighbor FROM core JOIN entries USING (id))",
    """SELECT id, id IN (SELECT id FROM core) AS is_core, block, degree, line
    FROM members LEFT JOIN lists USING (id)""",
)


def closed_neighborhood(spark: SparkSession, tables_path: str) -> DataFrame:
    """Return the adjacency lists of the sampled vertices (``is_core``) and their neighbours."""
    tables = Tables(spark, tables_path)
    adjacency_df = neighborhood.closed_neighborhood(
        tables.core(), tables.stored_lists()
    )
    return adjacency_df.select("id", "is_core", "block", "degree", "line")


BOUNDARY_EDGES_SQL = sql.with_ctes(
    sql.WHOLE_STORE, sql.BOUNDARY, "SELECT * FROM boundary_edges"
)


def boundary_edges(spark: SparkSession, tables_path: str) -> DataFrame:
    """Return the edges among each block's boundary vertices, flagging those path search prunes."""
    adjacency_df = Tables(spark, tables_path).stored_lists()
    return neighborhood.boundary_edges(neighborhood.Neighborhood.whole(adjacency_df))


PRUNE_BOUNDARY_EDGES_SQL = sql.with_ctes(
    sql.sampled_store(SAMPLE_RATIO),
    sql.BOUNDARY,
    "SELECT block, low_id, high_id FROM boundary_edges WHERE NOT pruned",
)


def prune_boundary_edges(spark: SparkSession, tables_path: str) -> DataFrame:
    """Return the sampled blocks' boundary edges that remain after pruning for path search."""
    sample_neighborhood = Tables(spark, tables_path).neighborhood()
    return neighborhood.prune_boundary_edges(
        neighborhood.boundary_edges(sample_neighborhood)
    )


BLOCK_SUBGRAPH_SQL = sql.with_ctes(
    sql.sampled_store(SAMPLE_RATIO),
    sql.BOUNDARY,
    sql.SUBGRAPH,
    "SELECT * FROM subgraph",
)


def block_subgraph(spark: SparkSession, tables_path: str) -> DataFrame:
    """Build the path-search subgraph for each sampled block, with every edge in both directions."""
    edges = neighborhood.block_subgraph(Tables(spark, tables_path).neighborhood())
    return to_symmetric_arcs(edges, "block", "touches_core").selectExpr(
        "block", "id AS src", "neighbor AS dst", "touches_core"
    )
