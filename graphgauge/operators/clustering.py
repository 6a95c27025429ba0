"""Clustering coefficients for a sample of stored adjacency lists or for a whole graph.

Both are derived from two per-vertex counts: ``n_neighbors`` and ``n_closed``. The latter is the
number of ordered pairs of neighbours that share an edge, which is twice the triangle count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from graphgauge.functions import measures
from graphgauge.operators.adjacency import adjacency_to_arcs, select_vertices
from graphgauge.operators.graph import Graph, to_symmetric_arcs, add_canonical_endpoints
from graphgauge.operators.neighborhood import Neighborhood
from graphgauge.operators.triangles import triangle_counts, triangles


def _direction_bit(src_col: str, dst_col: str) -> str:
    """Return SQL for an arc's flag in the ``sides`` bitmask: 1 from low id to high id, else 2."""
    return f"if({src_col} < {dst_col}, 1, 2)"


def _lists(src_col: str, dst_col: str, sides_col: str) -> str:
    return f"({sides_col} & {_direction_bit(src_col, dst_col)}) <> 0"


def count_core_triangles(neighborhood: Neighborhood) -> DataFrame:
    """Return exact ``id, block, n_neighbors, n_closed`` counts for the core vertices.

    Duplicate entries and self-loops are ignored. Lists are not symmetrized, so an edge recorded
    at only one endpoint closes one ordered pair instead of two.
    """
    arcs = adjacency_to_arcs(neighborhood.lists, "is_core").filter("id <> neighbor")
    neighborhood_ids = select_vertices(neighborhood.lists).selectExpr("id AS end_id")
    edges = (
        add_canonical_endpoints(arcs, "id", "neighbor")
        .groupBy("low_id", "high_id")
        .agg(
            expr(f"bit_or({_direction_bit('id', 'neighbor')}) AS sides"),
            expr("bool_or(is_core) AS from_core"),
        )
    )
    # Edges recorded at both endpoints are always inside the neighbourhood, so they skip the join.
    one_sided = edges.filter("sides < 3").selectExpr(
        "*", "if(sides = 1, high_id, low_id) AS end_id"
    )
    internal_one_sided = neighborhood.hubs.join(
        one_sided, neighborhood_ids, "end_id", "left_semi"
    ).drop("end_id")
    graph = Graph(edges.filter("sides = 3").unionByName(internal_one_sided))
    closed_pairs = triangles(graph, "sides", focus="from_core").selectExpr(f"""stack(3,
            a, if({_lists("a", "b", "ab")} AND {_lists("a", "c", "ac")}, bit_count(bc), 0),
            b, if({_lists("b", "a", "ab")} AND {_lists("b", "c", "bc")}, bit_count(ac), 0),
            c, if({_lists("c", "a", "ac")} AND {_lists("c", "b", "bc")}, bit_count(ab), 0)
        ) AS (id, closed)""")
    recorded_arcs = to_symmetric_arcs(graph.edges, "sides").filter(
        _lists("id", "neighbor", "sides")
    )
    return (
        select_vertices(neighborhood.core)
        .select("id", "block")
        .unionByName(recorded_arcs, allowMissingColumns=True)
        .unionByName(closed_pairs, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            expr("max(block) AS block"),
            expr("count(neighbor) AS n_neighbors"),
            measures.total("closed").alias("n_closed"),
        )
        .filter("block IS NOT NULL")
    )


def count_graph_triangles(graph: Graph) -> DataFrame:
    """Return ``id, n_neighbors, n_closed`` for every vertex of a simple graph."""
    return triangle_counts(graph).selectExpr(
        "id", "degree AS n_neighbors", "2 * n_triangles AS n_closed"
    )


def local_clustering(vertex_counts: DataFrame) -> DataFrame:
    """Add the neighbour pair count ``n_pairs`` and the local clustering ``coefficient``.

    The coefficient is 0 for vertices with fewer than two neighbours.
    """
    n_pairs = measures.ordered_pair_count("n_neighbors")
    coefficient = measures.closed_pair_ratio(col("n_closed"), n_pairs)
    return vertex_counts.withColumns({"n_pairs": n_pairs, "coefficient": coefficient})


def clustering_distribution(vertex_counts: DataFrame) -> DataFrame:
    """Return a ``coefficient, n_vertices`` histogram with summed ``n_closed`` and ``n_pairs``."""
    return (
        local_clustering(vertex_counts)
        .groupBy("coefficient")
        .agg(
            expr("count(1) AS n_vertices"),
            expr("sum(n_closed) AS n_closed"),
            expr("sum(n_pairs) AS n_pairs"),
        )
    )


def average_clustering() -> Column:
    """Return an aggregate expression for the mean coefficient of a histogram, including zeros."""
    return measures.weighted_mean("coefficient", "n_vertices")


def global_clustering() -> Column:
    """Return an aggregate expression for the fraction of neighbour pairs that share an edge.

    It can be applied to per-vertex rows or to a histogram.
    """
    return measures.closed_pair_ratio(F.sum("n_closed"), F.sum("n_pairs"))


def clustering_by_degree(vertex_counts: DataFrame) -> DataFrame:
    """Compute the mean clustering coefficient for each degree."""
    return (
        local_clustering(vertex_counts)
        .groupBy("n_neighbors")
        .agg(
            expr("count(1) AS n_vertices"),
            expr("avg(coefficient) AS avg_clustering"),
            expr("count_if(n_closed > 0) AS n_in_triangle"),
        )
    )
