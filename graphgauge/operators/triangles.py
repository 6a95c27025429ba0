"""Triangle enumeration on graphs with very large hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from graphgauge.operators.graph import (
    Graph,
    MaterializedGraph,
    to_symmetric_arcs,
    edge_vertices,
    flag_endpoints,
    add_canonical_endpoints,
)
from graphgauge.plans.broadcast import can_broadcast, broadcast_if_small
from graphgauge.plans.scratch import materialize, save
from graphgauge.plans.sizing import small_tasks, repartition_for_size
from graphgauge.plans.skew import HotKeys
from graphgauge.plans.tallies import sum_by_key

# Expanding one edge into wedges costs about as much as full enumeration over this many edges.
_EDGES_PER_WALK = 4


def triangles(graph: Graph, tag: str = "true", focus: str = "true") -> DataFrame:
    """Return each triangle of a simple graph once, as ``a, b, c``.

    ``tag`` is a low-cardinality SQL expression over the edges, returned for each triangle edge as
    ``ab, ac, bc``. ``focus`` is an edge predicate: triangles with fewer than two matching edges may
    be omitted, so a more selective predicate means less work.

    Every edge is oriented toward its higher-degree endpoint (Schank and Wagner, 2005). With ``m``
    edges, no vertex then has more than ``sqrt(2m)`` forward neighbors, and a hub has almost none.
    The triangles on an edge are the common forward neighbors of its endpoints, so each neighbor is
    sent only the part of the list that ranks after it. Small degrees are treated as ties.
    """
    if tag == focus == "true":
        table = graph.ahead
        lists_expr = "array(struct(true, true, ids)) AS lists"
        forward_lists = table.rows.selectExpr("id", "size(ids) AS n_ahead", lists_expr)
    else:
        with small_tasks(graph.edges.sparkSession, graph.n_pairs):
            n_wedges = expr("sum(n_ahead * n_ahead)")
            table = save(_forward_neighbors(graph, tag, focus), n_wedges=n_wedges)
        forward_lists = table.rows
    suffix_expr = "if(is_own, slice(a_ids, place + 2, size(a_ids)), a_ids) AS a_ids"
    a_neighbors = (
        forward_lists.filter("n_ahead >= 2")
        .selectExpr("id AS a", "lists", "inline(lists) AS (ab, ab_focused, ends)")
        .selectExpr(
            "a", "ab", "ab_focused", "ends", "inline(lists) AS (ac, ac_focused, a_ids)"
        )
        .filter("ab_focused OR ac_focused")
        .selectExpr("a", "ab", "ac", "a_ids", "ends", "ends[0] = a_ids[0] AS is_own")
        .selectExpr(
            "a", "ab", "ac", "a_ids", "is_own", "posexplode(ends) AS (place, b)"
        )
        .filter("NOT is_own OR place + 1 < size(a_ids)")
        .selectExpr("a", "ab", "ac", suffix_expr, "b")
    )
    b_neighbors = forward_lists.selectExpr(
        "id AS b", "inline(lists) AS (bc, focused, b_ids)"
    ).drop("focused")
    # Spark's size estimate misses that a_neighbors repeats each list per entry, so it might
    # broadcast that side.
    if can_broadcast(forward_lists.sparkSession, graph.n_pairs):
        joined = a_neighbors.join(broadcast(b_neighbors), "b")
    else:
        # Half of the wedges are shuffled, and four list entries are the size of one narrow row.
        n_rows = graph.n_pairs + (table.measured["n_wedges"] or 0) // 8
        joined = graph.hubs.merge_join(a_neighbors, b_neighbors, "b", n_rows)
    third_vertex_expr = "explode(array_intersect(b_ids, a_ids)) AS c"
    return joined.selectExpr("a", "b", third_vertex_expr, "ab", "ac", "bc")


def _forward_neighbors(graph: Graph, tag: str, focus: str) -> DataFrame:
    """Return ``id, n_ahead, lists``, with one rank-sorted id list per tag and focus value."""
    return (
        graph.pointed(f"{tag} AS tag", f"{focus} AS focused")
        .repartition("id")
        .groupBy("id", "tag", "focused")
        .agg(expr("sort_array(collect_list(struct(rank, neighbor))).neighbor AS ids"))
        .groupBy("id")
        .agg(
            expr("sum(size(ids)) AS n_ahead"),
            expr("collect_list(struct(tag, focused, ids)) AS lists"),
        )
    )


def triangles_for_edges(
    edges: DataFrame,
    predicate: str,
    tag: str = "true",
    sizes: tuple[int, int] | None = None,
) -> DataFrame:
    """Like ``triangles``, but return only those with at least one edge matching ``predicate``.

    Each matching edge is expanded into wedges at its lower-degree endpoint, and a join finds the
    closing edge. ``edges`` must form a simple graph. It is scanned a few times, but only the edges
    reached by the expansion are shuffled. If a large fraction of the edges matches, all triangles
    are enumerated and filtered instead, which shuffles less.

    ``sizes`` holds the matching and total edge counts. Passing it saves one scan.
    """
    tagged_edges = edges.selectExpr(
        "low_id", "high_id", f"{predicate} AS given", f"{tag} AS tag"
    )
    n_matching, n_edges = (
        sizes or tagged_edges.selectExpr("count_if(given)", "count(1)").first()
    )
    if n_matching * _EDGES_PER_WALK > n_edges:
        return (
            triangles(MaterializedGraph(tagged_edges, n_edges), "struct(given, tag)")
            .filter("ab.given OR ac.given OR bc.given")
            .selectExpr("a", "b", "c", "ab.tag AS ab", "ac.tag AS ac", "bc.tag AS bc")
        )
    arcs = to_symmetric_arcs(tagged_edges, "given", "tag")
    subgraph = Graph(tagged_edges.filter("given"))
    endpoints = broadcast_if_small(subgraph.degrees.select("id"), subgraph.n_vertices)
    degrees = save(
        arcs.join(endpoints, "id", "left_semi").groupBy("id").count(),
        most=F.max("count"),
    )
    hubs = HotKeys.from_counts(degrees.rows, degrees.measured["most"] or 0)
    is_ascending = "low_count <= high_count"
    ab_edges = subgraph.edges_with(degrees.rows).selectExpr(
        f"if({is_ascending}, low_id, high_id) AS a",
        f"if({is_ascending}, high_id, low_id) AS b",
        "tag AS ab",
    )
    # To avoid duplicates, a triangle with several matching edges is emitted only by the one
    # opposite the largest vertex id.
    ac_edges = arcs.selectExpr("id AS a", "neighbor AS c", "tag AS ac", "given")
    wedges = save(
        hubs.join(ac_edges, ab_edges, "a", n_few=subgraph.n_pairs)
        .filter("c <> b AND NOT (given AND b > c)")
        .drop("given")
    )
    return (
        broadcast_if_small(
            add_canonical_endpoints(wedges.rows, "b", "c"), wedges.n_rows
        )
        .join(tagged_edges, ["low_id", "high_id"])
        .filter("NOT (given AND a > c)")
        .selectExpr("a", "b", "c", "ab", "ac", "tag AS bc")
    )


def triangle_counts_for_vertices(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return ``id, n_neighbors, n_triangles`` for only the given distinct ``vertices``.

    Only edges among these vertices and their neighbors are shuffled. ``edges`` may have duplicates.
    """
    requested_ids = save(vertices.select("id"))
    pairs = edges.select("low_id", "high_id")
    flagged_edges = flag_endpoints(pairs, requested_ids).selectExpr(
        "low_id", "high_id", "low_hit OR high_hit AS own"
    )
    neighborhood_ids = save(
        edge_vertices(flagged_edges.filter("own"), "low_id", "high_id")
    )
    graph = Graph(
        flag_endpoints(flagged_edges, neighborhood_ids)
        .filter("low_hit AND high_hit")
        .distinct()
    )
    triangle_vertices = explode_triangle_vertices(
        triangles(graph, focus="own"), "1 AS n_triangles"
    )
    counts = sum_by_key(
        ["id"],
        requested_ids.rows,
        graph.degrees.toDF("id", "n_neighbors"),
        triangle_vertices,
    )
    return counts.join(requested_ids.rows, "id", "left_semi")


def explode_triangle_vertices(triangles_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Explode each triangle into three rows, one per vertex ``id``."""
    return triangles_df.selectExpr("explode(array(a, b, c)) AS id", *extra_exprs)


def triangle_counts(graph: Graph) -> DataFrame:
    """Return ``id, degree, n_triangles`` for every vertex."""
    return sum_by_key(
        ["id"],
        graph.degrees,
        explode_triangle_vertices(triangles(graph), "1 AS n_triangles"),
    )


def edge_common_neighbors(graph: Graph) -> DataFrame:
    """Return the common-neighbor count and Jaccard ``overlap`` of each edge's endpoints."""
    # Triangle edges have the same orientation as the graph's forward arcs.
    triangle_edges = triangles(graph).selectExpr(
        "stack(3, a, b, a, c, b, c) AS (id, neighbor)"
    )
    with small_tasks(triangle_edges.sparkSession, graph.n_pairs):
        common_counts = materialize(
            triangle_edges.groupBy("id", "neighbor").agg(expr("count(1) AS n_common"))
        )
    arcs = graph.arcs_ahead.unionByName(common_counts, allowMissingColumns=True)
    neighbor_degrees, join_keys = graph.degrees.toDF("neighbor", "far_degree"), [
        "neighbor"
    ]
    if graph.hubs:
        arcs = graph.hubs.scatter(arcs, "neighbor", "piece", by=["id"])
        neighbor_degrees, join_keys = graph.hubs.copy(
            neighbor_degrees, "neighbor", "piece"
        ), [*join_keys, "piece"]
    # Co-partition both sides so that one shuffle serves the aggregation and the degree join.
    arcs, neighbor_degrees = (
        repartition_for_size(df, join_keys, graph.n_pairs)
        for df in (arcs, neighbor_degrees)
    )
    counts = sum_by_key([*join_keys, "id"], arcs).join(
        neighbor_degrees.hint("shuffle_hash"), join_keys
    )
    overlap_expr = "coalesce(try_divide(n_common, degree + far_degree - 2 - n_common), 0D) AS overlap"
    return add_canonical_endpoints(counts, "id", "neighbor").selectExpr(
        "low_id", "high_id", "n_common", overlap_expr
    )
