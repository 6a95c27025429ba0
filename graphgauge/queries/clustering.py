"""Triangle and clustering queries: sampled estimates on the store and exact full-graph metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from graphgauge.jobs.estimate import run_estimator
from graphgauge.operators import approximate, changes, clustering, triangles
from graphgauge.operators.neighborhood import Neighborhood
from graphgauge.plans.scratch import with_totals
from graphgauge.queries import sql
from graphgauge.queries.tables import SAMPLE_RATIO, Tables

_SAMPLED_GLOBAL = (
    "coalesce(sum(n_closed) / nullif(sum(n_neighbors * (n_neighbors - 1)), 0), 0)"
)


def _sampled_triangle_counts(tables: Tables) -> DataFrame:
    return clustering.count_core_triangles(tables.neighborhood())


def _sampled_triangle_counts_sql(select_sql: str) -> str:
    return sql.with_ctes(
        sql.sampled_store(SAMPLE_RATIO), sql.CORE_TRIANGLE_COUNTS, select_sql
    )


ESTIMATE_CLUSTERING_SQL = _sampled_triangle_counts_sql(
    f"""SELECT coefficient, count(*) AS n_vertices,
        (SELECT avg(coefficient) FROM counters) AS avg_clustering,
        (SELECT {_SAMPLED_GLOBAL} FROM counters) AS global_clustering
    FROM counters GROUP BY coefficient"""
)


def estimate_clustering(spark: SparkSession, tables_path: str) -> DataFrame:
    """Run the clustering estimator on a 20% sample of the store's block files."""
    tables = Tables(spark, tables_path)
    output_path = tables.new_path("clustering")
    estimate = run_estimator(
        spark, "clustering", tables.store_files(), output_path, SAMPLE_RATIO
    )
    return estimate.table("avg_clustering", "global_clustering")


VERTEX_TRIANGLES_SQL = sql.with_ctes(
    sql.WHOLE_STORE,
    sql.CORE_TRIANGLE_COUNTS,
    "SELECT id, block, n_neighbors, n_closed FROM counters",
)


def vertex_triangles(spark: SparkSession, tables_path: str) -> DataFrame:
    """Return the neighbour and connected neighbour-pair counts for every vertex in the store."""
    adjacency_df = Tables(spark, tables_path).stored_lists()
    return clustering.count_core_triangles(Neighborhood.whole(adjacency_df))


SAMPLED_VERTEX_TRIANGLES_SQL = _sampled_triangle_counts_sql("SELECT * FROM counters")


def sampled_vertex_triangles(spark: SparkSession, tables_path: str) -> DataFrame:
    """Return exact counts and the clustering coefficient for each vertex in the sampled blocks."""
    triangle_counts = _sampled_triangle_counts(Tables(spark, tables_path))
    return clustering.local_clustering(triangle_counts).drop("n_pairs")


AVERAGE_CLUSTERING_SQL = _sampled_triangle_counts_sql(
    "SELECT avg(coefficient) AS avg_clustering FROM counters"
)


def average_clustering(spark: SparkSession, tables_path: str) -> DataFrame:
    """Estimate the store's average clustering coefficient from the sampled blocks."""
    histogram = clustering.clustering_distribution(
        _sampled_triangle_counts(Tables(spark, tables_path))
    )
    return histogram.agg(clustering.average_clustering().alias("avg_clustering"))


GLOBAL_CLUSTERING_SQL = _sampled_triangle_counts_sql(
    f"SELECT {_SAMPLED_GLOBAL} AS global_clustering FROM counters"
)


def global_clustering(spark: SparkSession, tables_path: str) -> DataFrame:
    """Estimate the store's global clustering coefficient (transitivity) from the sampled blocks."""
    vertices = clustering.local_clustering(
        _sampled_triangle_counts(Tables(spark, tables_path))
    )
    return vertices.agg(clustering.global_clustering().alias("global_clustering"))


CLUSTERING_BY_DEGREE_SQL = _sampled_triangle_counts_sql(
    """SELECT n_neighbors, count(*) AS n_vertices, avg(coefficient) AS avg_clustering,
        count(*) FILTER (n_closed > 0) AS n_in_triangle
    FROM counters GROUP BY n_neighbors"""
)


def clustering_by_degree(spark: SparkSession, tables_path: str) -> DataFrame:
    """Return the average clustering coefficient of the sampled vertices, grouped by degree."""
    return clustering.clustering_by_degree(
        _sampled_triangle_counts(Tables(spark, tables_path))
    )


EDGE_COMMON_NEIGHBORS_SQL = sql.with_ctes(
    sql.FOLLOW_EDGES,
    sql.SIMPLE_GRAPH,
    sql.TRIANGLES,
    "sides AS (SELECT unnest([a, a, b]) AS low, unnest([b, c, c]) AS high FROM triangles)",
    """SELECT upward.id AS low_id, neighbor AS high_id, count(low) AS n_common,
        coalesce(n_common / nullif(one.degree + other.degree - 2 - n_common, 0), 0) AS overlap
    FROM upward
    JOIN degrees one ON one.id = upward.id
    JOIN degrees other ON other.id = neighbor
    LEFT JOIN sides ON low = upward.id AND high = neighbor
    GROUP BY low_id, high_id, one.degree, other.degree""",
)


def edge_common_neighbors(spark: SparkSession, tables_path: str) -> DataFrame:
    """Count the common neighbours of each edge's endpoints in the social graph."""
    return triangles.edge_common_neighbors(Tables(spark, tables_path).follow_graph())


LOCAL_CLUSTERING_SQL = sql.with_ctes(
    sql.FOLLOW_EDGES, sql.SIMPLE_GRAPH, sql.TRIANGLES, "SELECT * FROM clustered"
)


def local_clustering(spark: SparkSession, tables_path: str) -> DataFrame:
    """Compute every account's exact triangle count and clustering coefficient, including hubs."""
    triangle_counts = clustering.count_graph_triangles(
        Tables(spark, tables_path).follow_graph()
    )
    return clustering.local_clustering(triangle_counts).selectExpr(
        "id", "n_neighbors AS degree", "n_closed div 2 AS n_triangles", "coefficient"
    )


CLUSTERING_DISTRIBUTION_SQL = sql.with_ctes(
    sql.WEB_EDGES,
    sql.SIMPLE_GRAPH,
    sql.TRIANGLES,
    f"""SELECT coefficient, count(*) AS n_vertices, (SELECT count(*) FROM triangles) AS n_triangles,
        (SELECT avg(coefficient) FROM clustered) AS avg_clustering,
        (SELECT {sql.GLOBAL_CLUSTERING} FROM clustered) AS global_clustering
    FROM clustered GROUP BY coefficient""",
)


def clustering_distribution(spark: SparkSession, tables_path: str) -> DataFrame:
    """Compute the web graph's exact clustering distribution, with average and global clustering."""
    triangle_counts = clustering.count_graph_triangles(
        Tables(spark, tables_path).web_graph()
    )
    return with_totals(
        clustering.clustering_distribution(triangle_counts),
        n_triangles=expr("sum(n_closed) div 6"),
        avg_clustering=clustering.average_clustering(),
        global_clustering=clustering.global_clustering(),
    ).drop("n_closed", "n_pairs")


TRIANGLES_AFTER_CHANGES_SQL = sql.with_ctes(
    sql.STORED_LISTS,
    sql.EDGE_STATES,
    """stored AS (
        SELECT DISTINCT least(id, neighbor) AS low_id, greatest(id, neighbor) AS high_id
        FROM entries
    )""",
    """versions AS (
        SELECT false AS changed, * FROM stored
        UNION SELECT true, * FROM stored ANTI JOIN states USING (low_id, high_id)
        UNION SELECT true, low_id, high_id FROM states WHERE present
    )""",
    """corners AS (
        SELECT ab.changed, unnest([ab.low_id, ab.high_id, bc.high_id]) AS id
        FROM versions ab
        JOIN versions bc ON bc.changed = ab.changed AND bc.low_id = ab.high_id
        JOIN versions ac
            ON ac.changed = ab.changed AND ac.low_id = ab.low_id AND ac.high_id = bc.high_id
        WHERE ab.low_id < ab.high_id AND bc.low_id < bc.high_id
    )""",
    """SELECT id, count(*) FILTER (NOT changed) AS triangles_before,
        count(*) FILTER (changed) AS triangles_after
    FROM corners GROUP BY id HAVING triangles_before <> triangles_after""",
)


def triangles_after_changes(spark: SparkSession, tables_path: str) -> DataFrame:
    """Return the stored vertices whose triangle counts the pending edge changes would alter."""
    tables = Tables(spark, tables_path)
    return changes.triangles_after_changes(
        tables.stored_lists(), tables.read("edge_changes")
    )


def approx_clustering_by_degree(spark: SparkSession, tables_path: str) -> DataFrame:
    """Estimate the social graph's mean clustering per degree bucket by wedge sampling (+/-0.02)."""
    return approximate.approx_clustering_by_degree(
        Tables(spark, tables_path).follow_graph()
    )
