"""Exact shortest-path distances on a whole graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, try_divide

from graphgauge.functions import measures
from graphgauge.functions.bitsets import WORD_BITS, BitSets
from graphgauge.functions.hashing import DEFAULT_SEED, seeded_digest
from graphgauge.operators.components import connected_components
from graphgauge.operators.graph import Graph
from graphgauge.operators.pair_counts import (
    LANDMARK_DEGREE,
    Distances,
    choose_landmarks,
)
from graphgauge.operators.traversal import (
    SOURCE_BATCH_SIZE,
    k_hop_neighborhoods,
    breadth_first_search,
    count_pairs,
    distances_from,
    batch_sources,
)
from graphgauge.plans.broadcast import prefilter_by_ids
from graphgauge.plans.ranking import global_cumulative_window
from graphgauge.plans.scratch import ScratchTable, materialize, save, with_totals
from graphgauge.plans.sizing import small_tasks
from graphgauge.plans.skew import HotKeys

# Resolve pairs within this many hops from direct neighbours before expanding larger neighbourhoods.
_NEAR_HOPS = 2


def all_pairs_path_lengths(graph: Graph, max_hops: int) -> DataFrame:
    """Return the count and fraction of ordered vertex pairs at each distance up to ``max_hops``.

    The cost grows with the number of pairs connected without passing through a hub, which suits
    sparse graphs such as road networks.
    """
    source_batches = batch_sources(graph.degrees.select("id"), WORD_BITS)
    landmarks = choose_landmarks(graph.degrees, graph.max_degree)
    counts = Distances.search(
        graph.arcs, source_batches, graph.hubs, landmarks, max_hops
    ).count_pairs()
    return _with_fraction(counts, graph.n_vertices, graph.n_vertices)


def sampled_source_path_lengths(
    graph: Graph, n_sources: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the distance distribution from randomly sampled sources, with no hop limit.

    Every row includes the mean distance and the effective diameter, which is the 90th percentile
    of the distances between connected pairs.
    """
    sources = (
        graph.degrees.select("id")
        .orderBy(seeded_digest("source", seed, "id"))
        .limit(n_sources)
    )
    source_batches = batch_sources(sources, min(n_sources, SOURCE_BATCH_SIZE))
    counts = count_pairs(breadth_first_search(graph.arcs, source_batches, graph.hubs))
    n_within = F.sum("n_pairs").over(global_cumulative_window("hops"))
    n_beyond = F.sum("n_pairs").over(global_cumulative_window(desc("hops"))) - col(
        "n_pairs"
    )
    distribution = _with_fraction(
        counts, min(n_sources, graph.n_vertices), graph.n_vertices
    )
    return with_totals(
        distribution.withColumn("covers_most", n_within >= 9 * n_beyond),
        mean_hops=measures.weighted_mean("hops", "n_pairs"),
        effective_diameter=expr("min(if(covers_most, hops, null))"),
    ).drop("covers_most")


def _with_fraction(counts: DataFrame, n_sources: int, n_vertices: int) -> DataFrame:
    total_pairs = lit(float(n_sources * (n_vertices - 1)))
    return counts.withColumn("fraction", try_divide("n_pairs", total_pairs))


def _largest_hub(graph: Graph) -> DataFrame:
    return graph.degrees.orderBy(desc("degree"), "id").limit(1)


def hub_distances(graph: Graph) -> DataFrame:
    """Return ``id, hops, via``: the distance to the largest hub and the lowest-id next hop."""
    distances = distances_from(graph.arcs, _largest_hub(graph), graph.hubs)
    next_hops = (
        graph.edges_with(distances)
        .filter("low_hops <> high_hops")
        .selectExpr(
            "if(low_hops > high_hops, low_id, high_id) AS id",
            "if(low_hops > high_hops, high_id, low_id) AS via",
        )
    )
    return (
        graph.degrees.select("id")
        .unionByName(distances, allowMissingColumns=True)
        .unionByName(next_hops, allowMissingColumns=True)
        .groupBy("id")
        .agg(expr("min(hops) AS hops"), expr("min(via) AS via"))
    )


def diameter_bounds(graph: Graph) -> DataFrame:
    """Bound each component's diameter with a double sweep (Magnien, Latapy and Habib, 2009).

    The diameter lies between any vertex's eccentricity and twice that value. The highest-degree
    vertex tends to be central and gives a tight upper bound; the vertex farthest from it gives a
    tight lower bound. All components are processed at once.
    """
    components = materialize(connected_components(graph))

    def find_farthest(sources: DataFrame, distance_col: str) -> DataFrame:
        distances = distances_from(graph.arcs, sources, graph.hubs).join(
            components, "id"
        )
        farthest = distances.groupBy("component", "component_size").agg(
            expr("max(struct(hops, id)) AS farthest")
        )
        return farthest.selectExpr(
            "component",
            "component_size AS n_vertices",
            f"farthest.hops AS {distance_col}",
            "farthest.id",
        )

    centers = (
        components.join(graph.degrees, "id")
        .groupBy("component")
        .agg(expr("max(struct(degree, id)).id AS id"))
    )
    first_sweep = materialize(find_farthest(centers, "from_centre"))
    second_sweep = find_farthest(first_sweep, "from_rim")
    return first_sweep.join(
        second_sweep.select("component", "from_rim"), "component"
    ).selectExpr(
        "component",
        "n_vertices",
        "from_rim AS lower_bound",
        "int(least(2 * from_centre, n_vertices - 1)) AS upper_bound",
    )


def pair_distances(
    graph: Graph,
    pairs: DataFrame,
    max_hops: int,
    landmark_degree: int = LANDMARK_DEGREE,
) -> DataFrame:
    """Add ``hops`` to rows with ``src, dst``: their exact distance, or null beyond ``max_hops``.

    A search that reaches a hub would duplicate the hub's entire neighbourhood for every pair. To
    avoid this, the largest hubs become landmarks, and a single BFS from them resolves every path
    through a landmark. The remaining paths are found by bidirectional search with the landmarks
    removed.
    """
    query_graph = Graph.simple(pairs)
    arcs, known_distances = graph.arcs, []
    if graph.max_degree >= landmark_degree:
        candidates = graph.degrees.filter(col("degree") >= landmark_degree)
        top_candidates = candidates.orderBy(desc("degree"), "id").limit(
            SOURCE_BATCH_SIZE
        )
        landmarks = batch_sources(top_candidates, SOURCE_BATCH_SIZE)
        known_distances.append(
            _distances_via_landmarks(graph, query_graph, landmarks, max_hops)
        )
        for endpoint_col in ("id", "neighbor"):
            arcs = arcs.join(
                broadcast(landmarks.select("id").toDF(endpoint_col)),
                endpoint_col,
                "left_anti",
            )
    if max_hops > _NEAR_HOPS + 1:
        known_distances = [
            _bidirectional_search(
                arcs, graph.hubs, query_graph, known_distances, _NEAR_HOPS
            )
        ]
        resolved = known_distances[0].filter(col("hops") <= _NEAR_HOPS + 1)
        query_graph = Graph(
            query_graph.edges.join(resolved, ["low_id", "high_id"], "left_anti")
        )
    shortest = _bidirectional_search(
        arcs, graph.hubs, query_graph, known_distances, max_hops
    )
    keyed = pairs.selectExpr(
        "*", "least(src, dst) AS low_id", "greatest(src, dst) AS high_id"
    )
    joined = HotKeys.of(keyed, "low_id").join(
        keyed, shortest, "low_id", "left", also=["high_id"]
    )
    return joined.selectExpr(*pairs.columns, "if(src = dst, 0, hops) AS hops")


def _distances_via_landmarks(
    graph: Graph, query_graph: Graph, landmarks: DataFrame, max_hops: int
) -> DataFrame:
    """Return the length of each query pair's shortest path through a landmark."""
    labels = (
        breadth_first_search(graph.arcs, landmarks, graph.hubs, max_hops)
        .join(query_graph.degrees, "id", "left_semi")
        .groupBy("id")
        .agg(expr("collect_list(struct(team, members, hops)) AS marks"))
    )
    n_shared = BitSets.like(landmarks, "members").size("one.members", "other.members")
    shares_landmark = f"one.team = other.team AND {n_shared} > 0"
    path_lengths = f"transform(high_marks, other -> if({shares_landmark}, one.hops + other.hops, null))"
    return (
        query_graph.edges_with(labels)
        .selectExpr(
            "low_id",
            "high_id",
            f"array_min(flatten(transform(low_marks, one -> {path_lengths}))) AS hops",
        )
        .filter(f"hops <= {max_hops}")
    )


def _bidirectional_search(
    arcs: DataFrame,
    hubs: HotKeys,
    query_graph: Graph,
    known_distances: list[DataFrame],
    max_hops: int,
) -> DataFrame:
    """Improve ``known_distances`` by intersecting the k-hop neighbourhoods of both endpoints."""
    radius = max_hops // 2
    pair_cols = ["low_id", "high_id"]
    neighborhoods = k_hop_neighborhoods(arcs, query_graph.degrees, hubs, radius)
    sizes = save(
        neighborhoods.groupBy("centre").count().toDF("id", "size"),
        total=measures.total("size"),
    )
    # Only the smaller neighbourhood is replicated for each pair; the larger one is probed.
    oriented_pairs = save(
        query_graph.edges_with(sizes.rows).selectExpr(
            *pair_cols,
            "if(low_size <= high_size, low_id, high_id) AS near",
            "if(low_size <= high_size, high_id, low_id) AS far",
        )
    )

    def get_neighborhoods(
        pairs: ScratchTable, endpoint_col: str, hops_col: str
    ) -> DataFrame:
        return prefilter_by_ids(
            neighborhoods.toDF("id", "member", "hops"), pairs, endpoint_col
        ).toDF(endpoint_col, "id", hops_col)

    with small_tasks(arcs.sparkSession, int(sizes.measured["total"])):
        expanded = query_graph.hubs.join(
            oriented_pairs.rows,
            get_neighborhoods(oriented_pairs, "near", "out"),
            "near",
        )
        intersections = query_graph.hubs.join(
            expanded,
            get_neighborhoods(oriented_pairs, "far", "back"),
            "far",
            also=["id"],
        )
        lengths = intersections.selectExpr(*pair_cols, "out + back AS hops")
        for distances in known_distances:
            lengths = lengths.unionByName(distances)
        shortest = materialize(
            lengths.groupBy(*pair_cols).agg(expr("min(hops) AS hops"))
        )
        if max_hops % 2 == 0:
            return shortest
        unresolved = save(oriented_pairs.rows.join(shortest, pair_cols, "left_anti"))
        near_frontiers = get_neighborhoods(unresolved, "near", "out").filter(
            f"out = {radius}"
        )
        far_frontiers = get_neighborhoods(unresolved, "far", "back").filter(
            f"back = {radius}"
        )
        pair_frontiers = query_graph.hubs.join(unresolved.rows, near_frontiers, "near")
        next_frontiers = hubs.join(arcs, pair_frontiers, "id").selectExpr(
            *pair_cols, "far", "neighbor AS id"
        )
        connected = query_graph.hubs.join(
            next_frontiers, far_frontiers, "far", "left_semi", also=["id"]
        )
        max_hop_pairs = connected.selectExpr(
            *pair_cols, f"{max_hops} AS hops"
        ).distinct()
        return shortest.unionByName(materialize(max_hop_pairs))
