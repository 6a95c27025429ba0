"""Joint degree distribution and degree correlation between edge endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from graphgauge.functions import measures
from graphgauge.operators.graph import Graph
from graphgauge.plans.broadcast import can_broadcast
from graphgauge.plans.ranking import global_cumulative_window
from graphgauge.plans.scratch import with_totals
from graphgauge.plans.skew import HotKeys


def edge_degree_pairs(
    arcs: DataFrame, vertices: DataFrame, hubs: HotKeys | None = None
) -> DataFrame:
    """Add ``x`` and ``y``, the min and max endpoint degree, to rows with ``degree, neighbor``.

    A neighbour missing from ``vertices`` gets degree 0 and is flagged as ``unlisted``.
    """
    degree_lookup = vertices.selectExpr("id AS neighbor", "degree AS far_degree")
    return (
        (hubs or HotKeys())
        .join(arcs, degree_lookup, "neighbor", "left")
        .selectExpr(
            *arcs.columns,
            "least(degree, coalesce(far_degree, 0)) AS x",
            "greatest(degree, far_degree) AS y",
            "far_degree IS NULL AS unlisted",
        )
    )


def aggregate_arc_weights(arcs: DataFrame, *group_cols: str) -> DataFrame:
    """Sum arc weights by ``degree`` and ``neighbor``.

    These arcs map to the same degree pair anyway. Pre-aggregating leaves a hub with one row per
    distinct degree, so the degree lookup join needs no salting.
    """
    return arcs.groupBy(*group_cols, "degree", "neighbor").agg(
        expr("sum(weight) AS weight"), expr("count(1) AS n_arcs")
    )


def joint_degree_weights(pairs: DataFrame) -> DataFrame:
    """Sum ``weight`` for each degree pair ``x, y``."""
    return pairs.groupBy("x", "y").agg(expr("sum(weight) AS weight"))


def exact_joint_degree_weights(graph: Graph) -> DataFrame:
    """Return the degree pairs of a multigraph, weighted by edge count."""
    return joint_degree_weights(
        graph.edges_with(graph.degrees).selectExpr(
            "least(low_degree, high_degree) AS x",
            "greatest(low_degree, high_degree) AS y",
            "copies AS weight",
        )
    )


def joint_degree_distribution(weights: DataFrame) -> DataFrame:
    """Add each degree pair's normalised weight as ``probability``, and the ``mean_end_degree``."""
    mean_end_degree = measures.weighted_mean("(x + y) / 2", "weight")
    degree_pairs = with_totals(
        weights, all_weight=F.sum("weight"), mean_end_degree=mean_end_degree
    )
    return degree_pairs.withColumn("probability", expr("weight / all_weight")).drop(
        "all_weight"
    )


def degree_assortativity(
    distribution: DataFrame, mean_degree: float | None
) -> DataFrame:
    """Return one row with the total ``weight`` and two endpoint degree correlations.

    ``assortativity`` correlates the smaller endpoint degree with the larger, centred on the mean
    vertex degree. ``symmetric_assortativity`` is Newman's (2002) coefficient, which treats both
    endpoints alike and centres on the mean endpoint degree. The two can differ widely, even in
    sign.
    """
    asymmetric_corr = measures.weighted_correlation(
        lit(mean_degree).cast("double"), "weight"
    )
    symmetric_corr = measures.weighted_correlation(
        col("mean_end_degree"), "weight", symmetric=True
    )
    return distribution.agg(
        measures.total("weight").alias("weight"),
        asymmetric_corr.alias("assortativity"),
        symmetric_corr.alias("symmetric_assortativity"),
    )


def neighbor_degrees(graph: Graph) -> DataFrame:
    """Return ``id, degree, neighbor_degree``, with the mean degree of each vertex's neighbours."""
    if can_broadcast(graph.edges.sparkSession, graph.n_pairs):
        arcs = graph.arcs_with(graph.degrees)
    else:
        # Shuffle each edge in one direction only, then emit a row for each endpoint.
        degree_lookup = graph.degrees.toDF("neighbor", "far_degree")
        edges = graph.hubs.merge_join(
            graph.arcs_ahead, degree_lookup, "neighbor", graph.n_pairs
        )
        arcs = edges.selectExpr(
            "stack(2, id, far_degree, neighbor, degree) AS (id, neighbor_degree)"
        )
    return arcs.groupBy("id").agg(
        expr("count(1) AS degree"), expr("avg(neighbor_degree) AS neighbor_degree")
    )


def neighbor_degree_by_degree(graph: Graph) -> DataFrame:
    """Return the mean neighbour degree for each degree.

    ``n_below`` counts the vertices whose degree is less than the mean degree of their neighbours.
    """
    return (
        neighbor_degrees(graph)
        .groupBy("degree")
        .agg(
            expr("count(1) AS n_vertices"),
            expr("avg(neighbor_degree) AS avg_neighbor_degree"),
            expr("count_if(degree < neighbor_degree) AS n_below"),
        )
    )


def rich_club_density(graph: Graph) -> DataFrame:
    """Return the density of the subgraph induced by each minimum degree threshold.

    An edge counts towards every threshold up to its smaller endpoint degree, so one cumulative
    histogram covers all thresholds.
    """
    vertices = graph.degrees.selectExpr(
        "degree AS min_degree", "1 AS vertex", "0 AS edge"
    )
    edges = graph.edges_with(graph.degrees).selectExpr(
        "least(low_degree, high_degree) AS min_degree", "0 AS vertex", "1 AS edge"
    )
    cumulative_window = global_cumulative_window(desc("min_degree"))
    return (
        vertices.unionByName(edges)
        .groupBy("min_degree")
        .agg(expr("sum(vertex) AS vertices"), expr("sum(edge) AS edges"))
        .select(
            "min_degree",
            F.sum("vertices").over(cumulative_window).alias("n_vertices"),
            F.sum("edges").over(cumulative_window).alias("n_edges"),
        )
        .filter("n_vertices >= 2")
        .withColumn(
            "density", expr("2 * n_edges") / measures.ordered_pair_count("n_vertices")
        )
    )
