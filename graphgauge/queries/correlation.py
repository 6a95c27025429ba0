"""Degree correlation queries: joint degree distribution, assortativity and rich-club density."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from graphgauge.jobs.estimate import run_estimator
from graphgauge.operators import joint_degree
from graphgauge.operators.adjacency import adjacency_to_arcs, find_hubs, select_vertices
from graphgauge.operators.graph import Graph
from graphgauge.queries import sql
from graphgauge.queries.samples import sample_edges
from graphgauge.queries.tables import SAMPLE_RATIO, Tables

_EDGE_DEGREES = """
edge_degrees AS (
    SELECT least(one.degree, other.degree) AS x, greatest(one.degree, other.degree) AS y
    FROM edges JOIN degrees one ON one.id = src JOIN degrees other ON other.id = dst
)"""

ESTIMATE_JOINT_DEGREE_SQL = sql.with_ctes(
    sql.sampled_store(SAMPLE_RATIO),
    sql.EDGE_SAMPLES,
    """shares AS (
        SELECT x, y, sum(degree) / sum(sum(degree)) OVER () AS p,
            (SELECT avg(degree) FROM core) AS m
        FROM draws GROUP BY x, y
    )""",
    """SELECT x, y, p AS probability,
        sum(p * (x - m) * (y - m)) OVER ()
            / nullif(sqrt(sum(p * (x - m) ** 2) OVER () * sum(p * (y - m) ** 2) OVER ()), 0)
            AS assortativity
    FROM shares""",
)


def estimate_joint_degree(spark: SparkSession, tables_path: str) -> DataFrame:
    """Run the joint-degree estimator on a 20% sample of the store's block files."""
    tables = Tables(spark, tables_path)
    output_path = tables.new_path("joint_degree")
    estimate = run_estimator(
        spark, "joint_degree", tables.store_files(), output_path, SAMPLE_RATIO
    )
    return estimate.table("assortativity")


EDGE_DEGREE_PAIRS_SQL = sql.with_ctes(
    sql.WHOLE_STORE, sql.EDGE_SAMPLES, "SELECT id, neighbor, x, y FROM cells"
)


def edge_degree_pairs(spark: SparkSession, tables_path: str) -> DataFrame:
    """Return the smaller and larger endpoint degree of every adjacency entry in the store."""
    adjacency_df = Tables(spark, tables_path).stored_lists()
    arcs = adjacency_to_arcs(adjacency_df, "degree")
    pairs = joint_degree.edge_degree_pairs(
        arcs, select_vertices(adjacency_df), find_hubs(adjacency_df)
    )
    return pairs.select("id", "neighbor", "x", "y")


JOINT_DEGREE_WEIGHTS_SQL = sql.with_ctes(
    sql.sampled_store(SAMPLE_RATIO),
    sql.EDGE_SAMPLES,
    "SELECT x, y, sum(1 / probability) AS weight FROM draws GROUP BY x, y",
)


def joint_degree_weights(spark: SparkSession, tables_path: str) -> DataFrame:
    """Estimate the number of adjacency entries (two per edge) in the store for each degree pair."""
    return joint_degree.joint_degree_weights(sample_edges(spark, tables_path))


JOINT_DEGREE_DISTRIBUTION_SQL = sql.with_ctes(
    sql.FOLLOW_EDGES,
    sql.END_DEGREES,
    _EDGE_DEGREES,
    """SELECT x, y, count(*) AS n_edges, n_edges / sum(n_edges) OVER () AS probability
    FROM edge_degrees GROUP BY x, y""",
)


def joint_degree_distribution(spark: SparkSession, tables_path: str) -> DataFrame:
    """Compute the exact joint degree distribution over all follow events."""
    graph = Graph.with_repeats(Tables(spark, tables_path).follow_edges())
    distribution = joint_degree.joint_degree_distribution(
        joint_degree.exact_joint_degree_weights(graph)
    )
    return distribution.selectExpr("x", "y", "weight AS n_edges", "probability")


DEGREE_ASSORTATIVITY_SQL = sql.with_ctes(
    sql.FOLLOW_EDGES,
    sql.END_DEGREES,
    _EDGE_DEGREES,
    """SELECT count(*) AS n_edges,
        sum((x - m) * (y - m)) / nullif(sqrt(sum((x - m) ** 2) * sum((y - m) ** 2)), 0)
            AS assortativity,
        2 * sum((x - q) * (y - q)) / nullif(sum((x - q) ** 2 + (y - q) ** 2), 0)
            AS symmetric_assortativity
    FROM edge_degrees, (SELECT avg(degree) AS m FROM degrees),
        (SELECT avg((x + y) / 2) AS q FROM edge_degrees)""",
)


def degree_assortativity(spark: SparkSession, tables_path: str) -> DataFrame:
    """Compute the social graph's exact assortativity with the estimator's and Newman's formulas."""
    graph = Graph.with_repeats(Tables(spark, tables_path).follow_edges())
    mean_degree = graph.degrees.agg(avg("degree")).first()[0]
    distribution = joint_degree.joint_degree_distribution(
        joint_degree.exact_joint_degree_weights(graph)
    )
    correlations = joint_degree.degree_assortativity(distribution, mean_degree)
    return correlations.withColumnRenamed("weight", "n_edges")


NEIGHBOR_DEGREE_BY_DEGREE_SQL = sql.with_ctes(
    sql.WEB_EDGES,
    sql.SIMPLE_GRAPH,
    """around AS (
        SELECT count(*) AS own, sum(degree) AS summed
        FROM arcs JOIN degrees ON degrees.id = neighbor GROUP BY arcs.id
    )""",
    """SELECT own AS degree, count(*) AS n_vertices, avg(summed / own) AS avg_neighbor_degree,
        count(*) FILTER (own * own < summed) AS n_below
    FROM around GROUP BY own""",
)


def neighbor_degree_by_degree(spark: SparkSession, tables_path: str) -> DataFrame:
    """Compute the average neighbour degree for each vertex degree in the web graph."""
    return joint_degree.neighbor_degree_by_degree(
        Tables(spark, tables_path).web_graph()
    )


RICH_CLUB_DENSITY_SQL = sql.with_ctes(
    sql.FOLLOW_EDGES,
    sql.SIMPLE_GRAPH,
    """clubs AS (
        SELECT min_degree, id
        FROM (SELECT DISTINCT degree AS min_degree FROM degrees)
        JOIN degrees ON degree >= min_degree
    )""",
    """SELECT one.min_degree, count(DISTINCT one.id) AS n_vertices, count(other.id) // 2 AS n_edges,
        2 * n_edges / (n_vertices * (n_vertices - 1)) AS density
    FROM clubs one JOIN arcs USING (id)
    LEFT JOIN clubs other ON other.id = neighbor AND other.min_degree = one.min_degree
    GROUP BY one.min_degree HAVING n_vertices >= 2""",
)


def rich_club_density(spark: SparkSession, tables_path: str) -> DataFrame:
    """Compute the edge density among accounts at or above each degree threshold."""
    return joint_degree.rich_club_density(Tables(spark, tables_path).follow_graph())
