"""Summary statistics for a whole graph and its monthly snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from graphgauge.functions import measures
from graphgauge.operators.clustering import (
    global_clustering,
    count_graph_triangles,
    local_clustering,
)
from graphgauge.operators.graph import Graph, to_symmetric_arcs, add_canonical_endpoints
from graphgauge.operators.triangles import triangles
from graphgauge.plans.ranking import global_cumulative_window
from graphgauge.plans.scratch import materialize
from graphgauge.plans.sizing import small_tasks
from graphgauge.plans.tallies import sum_by_key


def graph_profile(graph: Graph) -> DataFrame:
    """Return one row of size, degree and clustering metrics for a simple graph.

    The result is empty if the graph has no edges.
    """
    mean_degree = avg("n_neighbors")
    profile = (
        local_clustering(count_graph_triangles(graph))
        .agg(
            expr("count(1) AS n_vertices"),
            expr("sum(n_neighbors) div 2 AS n_edges"),
            expr("sum(n_closed) div 6 AS n_triangles"),
            expr("max(n_neighbors) AS max_degree"),
            mean_degree.alias("avg_degree"),
            measures.density(mean_degree, count("*")).alias("density"),
            expr("avg(coefficient) AS avg_clustering"),
            global_clustering().alias("global_clustering"),
        )
        .filter("n_vertices > 0")
    )
    with small_tasks(profile.sparkSession, graph.n_pairs):
        return materialize(profile)


def graph_growth_by_month(
    events: DataFrame, timestamp_col: str = "created_at"
) -> DataFrame:
    """Compute size, density and global clustering at the end of each month that added an edge.

    An edge is dated by its first event, a vertex by its first edge and a triangle by its last edge.
    Triangles are therefore enumerated once, on the final graph, and the snapshots are cumulative
    sums of monthly increments.
    """
    graph = Graph(
        add_canonical_endpoints(
            events.filter(f"src <> dst AND {timestamp_col} IS NOT NULL")
        )
        .groupBy("low_id", "high_id")
        .agg(expr(f"trunc(date(min({timestamp_col})), 'month') AS month_start"))
    )
    degree = F.sum("count").over(Window.partitionBy("id").orderBy("month_start"))
    vertex_increments = (
        to_symmetric_arcs(graph.edges, "month_start")
        .groupBy("id", "month_start")
        .count()
        .select(
            "month_start", degree.alias("now"), (degree - col("count")).alias("earlier")
        )
        .select(
            "month_start",
            expr("if(earlier = 0, 1, 0) AS n_vertices"),
            (
                measures.ordered_pair_count("now")
                - measures.ordered_pair_count("earlier")
            ).alias("n_pairs"),
        )
    )
    increments = [
        vertex_increments,
        graph.edges.selectExpr("month_start", "1 AS n_edges"),
        triangles(graph, "month_start").selectExpr(
            "greatest(ab, ac, bc) AS month_start", "1 AS n_triangles"
        ),
    ]
    count_cols = ["n_vertices", "n_edges", "n_triangles", "n_pairs"]
    cumulative_window = global_cumulative_window("month_start")
    mean_degree = expr("2 * n_edges / n_vertices")
    return (
        sum_by_key(["month_start"], *increments)
        .select(
            "month_start",
            *(F.sum(name).over(cumulative_window).alias(name) for name in count_cols),
        )
        .withColumns(
            {
                "avg_degree": mean_degree,
                "density": measures.density(mean_degree, col("n_vertices")),
                "global_clustering": measures.closed_pair_ratio(
                    expr("6 * n_triangles"), col("n_pairs")
                ),
            }
        )
        .drop("n_pairs")
    )
