"""Vertex degrees and degree distribution metrics.

The metrics are computed from a histogram, so any number of them needs only one pass over the
vertices, and they apply to both samples and whole graphs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, floor, lit, row_number

from graphgauge.functions import measures
from graphgauge.functions.formats import IN, OUT
from graphgauge.operators.graph import Graph, canonical_edges
from graphgauge.plans.ranking import global_cumulative_window
from graphgauge.plans.scratch import materialize, save, with_totals

_DEGREES_PER_TILE = 1024


def edge_endpoint_degrees(edges: DataFrame) -> DataFrame:
    """Return ``id, degree``, counting every parallel edge and counting self-loops twice."""
    endpoints = edges.selectExpr("explode(array(src, dst)) AS id")
    return endpoints.groupBy("id").agg(expr("count(1) AS degree"))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Return each vertex's out-, in- and total degree and distinct and mutual neighbour counts."""
    endpoints = canonical_edges(edges).selectExpr(
        "stack(2, low_id, n_upward, high_id, copies - n_upward) AS (id, n_out)",
        "copies",
        "mutual",
        "low_id <> high_id AS proper",
    )
    # An endpoint adds a neighbour, makes one mutual, or is surplus (a duplicate or a self-loop).
    # Shuffle the surplus instead of the neighbour count, since its zeros compress well.
    totals = endpoints.groupBy("id").agg(
        expr("sum(n_out) AS out_degree"),
        expr("sum(copies - n_out) AS in_degree"),
        expr("count_if(mutual) AS n_mutual"),
        expr("sum(copies - int(proper) - int(mutual)) AS n_surplus"),
    )
    return totals.selectExpr(
        "id",
        "out_degree",
        "in_degree",
        "out_degree + in_degree AS degree",
        "coalesce(out_degree + in_degree - n_mutual - n_surplus, 0) AS n_neighbors",
        "n_mutual",
    )


def degree_distribution(vertices: DataFrame, *group_cols: str) -> DataFrame:
    """Return the histogram ``degree, n_vertices`` with raw counts."""
    return vertices.groupBy(*group_cols, "degree").agg(expr("count(1) AS n_vertices"))


def sample_size() -> Column:
    """Return a histogram aggregate for the number of vertices."""
    return measures.total("n_vertices")


def average_degree() -> Column:
    """Return a histogram aggregate for the mean degree."""
    return measures.weighted_mean("degree", "n_vertices")


def graph_density(n_vertices: int | Column) -> Column:
    """Return a histogram aggregate for the density of a graph with ``n_vertices`` in total.

    Direction is ignored, so on a directed graph this is twice the directed density.
    """
    return measures.density(average_degree(), n_vertices)


def power_law_exponent() -> Column:
    """Return a histogram aggregate for the power-law exponent, fitted over all positive degrees."""
    return measures.tail_exponent(**measures.degree_moments("n_vertices"))


def degree_summary(histogram: DataFrame) -> DataFrame:
    """Return one row of size and degree metrics from the histogram of a whole graph."""
    return histogram.agg(
        sample_size().alias("n_vertices"),
        expr("coalesce(sum(degree * n_vertices), 0) div 2 AS n_edges"),
        expr("min(degree) AS min_degree"),
        expr("max(degree) AS max_degree"),
        average_degree().alias("avg_degree"),
        graph_density(sample_size()).alias("density"),
        power_law_exponent().alias("power_law_exponent"),
    )


def degree_shares(histogram: DataFrame) -> DataFrame:
    """Add the fraction of vertices with each degree, and with at least that degree (the CCDF)."""
    tail_counts = histogram.withColumn(
        "n_tail", _reverse_cumulative(F.sum("n_vertices"))
    )
    return with_totals(tail_counts, n_all=sample_size()).selectExpr(
        "degree",
        "n_vertices",
        "n_vertices / n_all AS fraction",
        "n_tail / n_all AS tail_fraction",
    )


def in_out_degree_distribution(adjacency_lists: DataFrame) -> DataFrame:
    """Count vertices by in- and out-degree. An undirected adjacency entry counts towards both."""
    histogram = (
        adjacency_lists.groupBy("id")
        .agg(
            expr(f"sum(size(array_remove(labels, '{OUT}'))) AS in_degree"),
            expr(f"sum(size(array_remove(labels, '{IN}'))) AS out_degree"),
        )
        .groupBy("in_degree", "out_degree")
        .agg(expr("count(1) AS n_vertices"))
    )
    return with_totals(histogram, n_all=sample_size()).selectExpr(
        *histogram.columns, "n_vertices / n_all AS fraction"
    )


def top_hubs(graph: Graph, n_hubs: int) -> DataFrame:
    """Rank a multigraph's highest-degree vertices and compute their cumulative edge coverage."""
    sort_cols = [desc("degree"), "id"]
    hubs = materialize(
        graph.degrees.orderBy(*sort_cols)
        .limit(n_hubs)
        .withColumn("hub_rank", row_number().over(global_cumulative_window(*sort_cols)))
    )
    edges = graph.edges
    for side in ("low", "high"):
        ranks = hubs.select("id", "hub_rank").toDF(f"{side}_id", f"{side}_rank")
        edges = edges.join(broadcast(ranks), f"{side}_id", "left")
    # Attribute each edge to its top-ranked hub, or to the null rank if neither endpoint is a hub.
    counts_by_rank = save(
        edges.groupBy(expr("least(low_rank, high_rank) AS hub_rank")).agg(
            expr("sum(copies) AS n_edges")
        ),
        n_edges=F.sum("n_edges"),
    )
    n_covered = F.sum("n_edges").over(global_cumulative_window("hub_rank"))
    return hubs.join(counts_by_rank.rows, "hub_rank", "left").select(
        "hub_rank",
        "id",
        "degree",
        n_covered.alias("n_edges_covered"),
        (n_covered / lit(counts_by_rank.measured["n_edges"])).alias("covered_fraction"),
    )


def power_law_tail_fit(histogram: DataFrame, min_tail: int = 50) -> DataFrame:
    """Fit the power-law exponent at every lower cutoff and flag the best-fitting cutoff.

    ``fit_gap`` is the Kolmogorov-Smirnov distance of Clauset, Shalizi and Newman (2009). The CCDF
    is partitioned into tiles, and each cutoff is evaluated against its own tile and those with
    higher degrees. The cost is quadratic in the number of distinct degrees, and therefore at most
    linear in the number of edges.
    """
    tail_stats = materialize(
        histogram.filter("degree > 0").select(
            "degree",
            _reverse_cumulative(F.sum("n_vertices")).alias("n_tail"),
            _reverse_cumulative(expr("sum(ln(degree) * n_vertices)")).alias("log_sum"),
            _reverse_cumulative(F.max("degree")).alias("largest"),
            floor((_reverse_cumulative(row_number()) - 1) / _DEGREES_PER_TILE).alias(
                "tile"
            ),
        )
    )
    exponent = measures.tail_exponent(
        *map(col, ("n_tail", "log_sum", "degree", "largest"))
    )
    cutoffs = tail_stats.filter(
        f"n_tail >= {int(min_tail)} AND degree < largest"
    ).select(
        col("degree").alias("cutoff"),
        "n_tail",
        exponent.alias("exponent"),
        expr("explode(sequence(0L, tile)) AS tile"),
    )
    tiles = tail_stats.groupBy("tile").agg(
        expr("collect_list(struct(degree, n_tail)) AS curve")
    )
    deviation = "abs(point.n_tail / n_tail - pow(point.degree / cutoff, 1 - exponent))"
    max_deviation = f"array_max(transform(curve, point -> if(point.degree >= cutoff, {deviation}, 0)))"
    fits = (
        cutoffs.repartition("cutoff", "tile")
        .join(tiles, "tile")
        .groupBy("cutoff", "n_tail", "exponent")
        .agg(expr(f"max({max_deviation}) AS fit_gap"))
    )
    return with_totals(
        fits, best=expr("min(struct(fit_gap, cutoff)).cutoff")
    ).selectExpr(*fits.columns, "cutoff = best AS is_best")


def _reverse_cumulative(aggregate: Column) -> Column:
    """Apply ``aggregate`` over the histogram rows with at least the current row's degree."""
    return aggregate.over(global_cumulative_window(desc("degree")))
