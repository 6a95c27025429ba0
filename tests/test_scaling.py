"""Test that expensive operators stay correct while limiting shuffle volume and intermediate data."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from graphgauge.estimators import ESTIMATORS, estimate_all
from graphgauge.operators import cores, paths, triangles
from graphgauge.operators.accuracy import path_estimate_bias
from graphgauge.operators.adjacency import undirected_adjacency
from graphgauge.operators.block_search import SUBGRAPH_ROWS_SETTING
from graphgauge.operators.degree import vertex_degrees
from graphgauge.operators.distances import all_pairs_path_lengths, pair_distances
from graphgauge.operators.graph import Graph, event_edges
from graphgauge.operators.joint_degree import neighbor_degrees
from graphgauge.operators.neighborhood import (
    Neighborhood,
    _anchored_boundaries,
    boundary_edges,
)
from graphgauge.operators.pair_counts import Distances
from graphgauge.operators.profiles import graph_profile
from graphgauge.plans.broadcast import BROADCAST_ROWS_SETTING
from graphgauge.plans.scratch import scratch_scope
from graphgauge.plans.sizing import TASK_ROWS_SETTING, small_tasks
from graphgauge.plans.skew import HOT_ROWS_SETTING
from graphgauge.queries.catalog import all_queries
from graphgauge.queries.tables import Tables
from graphgauge.sources.literals import literal_table
from tests import plain
from tests.comparing import assert_rows
from tests.plain import make_edges_df

TINY_TASK_CONF = {
    TASK_ROWS_SETTING: 200,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
}
NO_BROADCAST_CONF = {
    BROADCAST_ROWS_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def _create_session(spark, conf):
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def _generate_random_edges(n_vertices, n_edges, hubs=()):
    rng = random.Random(n_edges)
    edges = [rng.sample(range(n_vertices), 2) for _ in range(n_edges)]
    return edges + [(-n, v) for n in hubs for v in rng.sample(range(n_vertices), n)]


def _search_as_single_block(session, edges):
    adjacency_df = undirected_adjacency(make_edges_df(session, edges))
    neighborhood = Neighborhood.whole(adjacency_df.selectExpr("*", "0 AS block"))
    return paths.bounded_distances(
        neighborhood, paths.core_source_batches(neighborhood.core)
    )


@pytest.mark.parametrize(("n_vertices", "n_edges"), [(30_000, 12_000), (300, 450)])
def test_block_search_is_exact_for_sparse_and_dense_blocks(spark, n_vertices, n_edges):
    edges = _generate_random_edges(n_vertices, n_edges, hubs=[40])
    graph = plain.build_simple_graph(edges)
    result = _search_as_single_block(spark, edges)
    expected = [
        (0, v, n, s)
        for s in graph
        for v, n in plain.compute_distances(graph, s).items()
        if 0 < n <= 5
    ]
    assert sorted(map(tuple, result.pairs().collect())) == sorted(expected)
    counts = {row[:3]: row.n_pairs for row in result.count_per_target().collect()}
    assert counts == Counter(row[:3] for row in expected)
    assert result.dealt.rdd.getNumPartitions() > 1


def test_oversized_block_falls_back_to_join_based_search(spark):
    result = _search_as_single_block(
        _create_session(spark, {SUBGRAPH_ROWS_SETTING: 4}), "1-2 2-3"
    )
    assert isinstance(result, Distances)
    assert_rows(result.count_pairs(), [(0, 1, 4), (0, 2, 2)])


def _capture_saved_tables(module, monkeypatch):
    tables, original_save = [], module.save
    monkeypatch.setattr(
        module,
        "save",
        lambda *a, **k: tables.append(original_save(*a, **k)) or tables[-1],
    )
    return tables


def test_exact_distance_search_prunes_paths_leading_away_from_block(spark):
    # The block holds the endpoints of a five-hop path. A large star is attached to the path's middle.
    edges = plain.pairs("0-1 1-2 2-3 3-4 4-5 2-6") + [
        (6, leaf) for leaf in range(10, 500)
    ]
    adjacency_df = undirected_adjacency(make_edges_df(spark, edges)).selectExpr(
        "*", "0 AS block"
    )
    with scratch_scope() as scope:
        assert_rows(
            path_estimate_bias(adjacency_df.filter("id IN (0, 5)"), adjacency_df),
            [(5, -1, 1)],
        )
        assert (
            sum(table.n_rows for table in scope.tables if "hops" in table.rows.columns)
            < 50
        )


def test_core_number_updates_do_not_rewrite_unaffected_vertices(spark, monkeypatch):
    cliques = [(v, w) for v in range(100, 2100) for w in range(v + 1, v // 4 * 4 + 4)]
    triangle_strip = [(v, v + step) for v in range(14) for step in (1, 2)]
    saved_tables = _capture_saved_tables(cores, monkeypatch)
    result_df = cores.core_numbers(
        Graph.simple(make_edges_df(spark, cliques + triangle_strip))
    )
    expected = plain.compute_core_numbers(
        plain.build_simple_graph(cliques + triangle_strip)
    )
    assert_rows(result_df.drop("degree"), list(expected.items()))
    row_counts = [
        table.n_rows for table in saved_tables if "slack" in table.rows.columns
    ]
    assert len(row_counts) > 4 and max(row_counts[1:]) < 50


def test_large_batch_of_new_edges_does_not_materialize_wedges(spark):
    pairs_df = spark.range(900).selectExpr("id div 30 AS low_id", "id % 30 AS high_id")
    with scratch_scope() as scope:
        actual = triangles.triangles_for_edges(
            pairs_df.filter("low_id < high_id"), "high_id >= 20"
        ).collect()
        assert max(table.n_rows for table in scope.tables) <= 435
    expected = [
        triangle for triangle in combinations(range(30), 3) if triangle[2] >= 20
    ]
    assert sorted(tuple(sorted(row[:3])) for row in actual) == expected


def test_nearby_pairs_do_not_expand_large_neighborhoods(spark):
    star = Graph.simple(spark.range(1, 401).selectExpr("0L AS src", "id AS dst"))
    pairs_df = spark.range(1, 400).selectExpr("id AS src", "id + 1 AS dst")
    with scratch_scope() as scope:
        assert_rows(
            pair_distances(star, pairs_df, 5), [(v, v + 1, 2) for v in range(1, 400)]
        )
        assert max(table.n_rows for table in scope.tables) == star.n_vertices


def test_large_frontier_uses_more_tasks_than_shuffle_partitions(spark):
    session = _create_session(spark, {**TINY_TASK_CONF, BROADCAST_ROWS_SETTING: 0})
    n = 200 * max(8, spark.sparkContext.defaultParallelism)
    ring = Graph.simple(
        session.range(n).selectExpr("id AS src", f"(id + 1) % {n} AS dst")
    )
    with scratch_scope() as scope:
        assert_rows(
            all_pairs_path_lengths(ring, 2).drop("fraction"), [(1, 2 * n), (2, 2 * n)]
        )
        assert len(scope.tables[-1].rows.inputFiles()) > 8


def _count_shuffled_rows(df):
    """Execute the query and return the number of rows written by each shuffle."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan().finalPhysicalPlan()]
    for node in nodes:
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
    return counts


def test_adjacency_list_is_not_shuffled_to_its_last_neighbor(spark):
    session = _create_session(spark, {BROADCAST_ROWS_SETTING: 0})
    disjoint_triangles_df = session.range(300).selectExpr(
        "id AS src", "id div 3 * 3 + (id + 1) % 3 AS dst"
    )
    result_df = triangles.triangles(Graph.simple(disjoint_triangles_df))
    assert sorted(_count_shuffled_rows(result_df)) == [100, 200]
    assert result_df.count() == 100


def test_adjacency_intersection_parallelism_scales_with_graph_size(spark):
    session = _create_session(
        spark, {TASK_ROWS_SETTING: 200, BROADCAST_ROWS_SETTING: 10}
    )
    n_tasks = 2 * max(8, spark.sparkContext.defaultParallelism)
    edges = _generate_random_edges(100 * n_tasks, 200 * n_tasks, hubs=[70, 300, 500])
    neighbors = plain.build_simple_graph(edges)
    graph = Graph.simple(make_edges_df(session, edges))
    assert triangles.triangles(graph).rdd.getNumPartitions() > n_tasks
    common_counts = triangles.edge_common_neighbors(graph).collect()
    assert len(common_counts) == graph.n_pairs
    assert all(
        row.n_common == len(neighbors[row[0]] & neighbors[row[1]])
        for row in common_counts
    )


def test_degree_aggregation_parallelism_scales_with_event_count(spark, tmp_path):
    session = _create_session(spark, TINY_TASK_CONF)
    n = 600 * max(8, spark.sparkContext.defaultParallelism)
    ring_df = session.range(n).selectExpr(
        "id AS event_id", "id AS src", f"(id + 1) % {n} AS dst"
    )
    ring_df.write.parquet(f"{tmp_path}/follow_events.parquet")
    result_df = all_queries()["vertex_degrees"].run(session, str(tmp_path))
    assert_rows(result_df, [(v, 1, 1, 2, 2, 0) for v in range(n)])
    assert len(result_df.inputFiles()) > n // 600


def test_degrees_are_shuffled_as_four_partial_sums_per_vertex(spark):
    session = _create_session(spark, {"spark.sql.adaptive.enabled": "false"})
    result_df = vertex_degrees(
        session.range(0, 1000, 1, 4).selectExpr("0L AS src", "id + 1 AS dst")
    )
    assert_rows(
        result_df,
        [(0, 1000, 0, 1000, 1000, 0), *((v, 0, 1, 1, 1, 0) for v in range(1, 1001))],
    )
    node = result_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.child()
    assert node.output().size() == 1 + 4
    assert node.metrics().apply("shuffleRecordsWritten").value() < 1100


def test_degrees_with_duplicates_self_loops_and_null_endpoints(spark):
    reciprocal = [(1, 1, 2), (1, 1, 2), (2, 1, 2), (3, 2, 1), (4, 2, 1)]
    one_way = [(5, 3, 1), (None, 3, 1), (None, 3, 1)]
    self_loops = [(6, 1, 1), (7, -4, -4), (8, -4, -4)]
    null_endpoints = [(9, None, 5), (10, 1, None), (11, None, None)]

    def compute_degrees(events):
        events_df = literal_table(
            spark, events, "event_id bigint, src bigint, dst bigint"
        )
        return vertex_degrees(event_edges(events_df))

    expected = [
        (1, 3, 5, 8, 2, 1),
        (2, 2, 2, 4, 1, 1),
        (3, 2, 0, 2, 1, 0),
        (-4, 2, 2, 4, 0, 0),
    ]
    assert_rows(
        compute_degrees(reciprocal + one_way + self_loops + null_endpoints), expected
    )
    assert_rows(compute_degrees(null_endpoints), [])
    assert_rows(compute_degrees([]), [])


def test_nested_small_tasks_contexts_restore_session_conf(spark):
    user_conf_key = "spark.sql.files.minPartitionNum"
    session = _create_session(spark, {user_conf_key: 3})
    original_conf = session.conf.getAll
    with small_tasks(session, 10**10):
        with small_tasks(session, 10**11):
            assert session.conf.get(user_conf_key) == "3"
        assert session.conf.getAll != original_conf
    assert session.conf.getAll == original_conf


def test_edge_orientation_uses_one_shuffle_regardless_of_vertex_count(spark):
    conf = {BROADCAST_ROWS_SETTING: 10, "spark.sql.autoBroadcastJoinThreshold": -1}
    graph = Graph.simple(
        make_edges_df(
            _create_session(spark, conf), _generate_random_edges(500, 900, hubs=[200])
        )
    )
    assert _count_shuffled_rows(
        triangles._forward_neighbors(graph, "true", "true")
    ) == [graph.n_pairs]


def test_estimate_all_fetches_neighborhood_only_once(spark, awkward_path):
    store = Tables(spark, awkward_path).store()
    with scratch_scope() as scope:
        estimates = estimate_all(store, 0.5)
        assert sum("is_core" in table.rows.columns for table in scope.tables) == 1
        assert list(estimates) == list(ESTIMATORS)
        for name in ("clustering", "path_lengths"):
            standalone = ESTIMATORS[name](store, 0.5)
            assert estimates[name].summary == pytest.approx(standalone.summary)
            assert_rows(
                estimates[name].distribution,
                list(map(tuple, standalone.distribution.collect())),
            )


def test_fetch_and_count_parallelism_scales_with_core_size(spark):
    session = _create_session(spark, TINY_TASK_CONF)
    n_tasks = max(8, spark.sparkContext.defaultParallelism)
    n = 100 * n_tasks
    ring_df = session.range(2 * n).selectExpr("id AS src", f"(id + 1) % {2 * n} AS dst")
    adjacency_df = undirected_adjacency(ring_df).selectExpr("*", "0 AS block")
    neighborhood = Neighborhood.around(adjacency_df.filter("id % 2 = 0"), adjacency_df)
    assert len(neighborhood.lists.inputFiles()) > 2 * n_tasks
    counts_df = paths.bounded_distances(
        neighborhood, paths.core_source_batches(neighborhood.core)
    ).count_per_target()
    assert counts_df.rdd.getNumPartitions() > 2 * n_tasks
    assert_rows(counts_df, [(0, 2 * v, hops, 2) for v in range(n) for hops in (2, 4)])


@pytest.mark.parametrize("broadcast_rows", [10, 1000])
def test_anchor_lookup_avoids_shuffling_all_adjacency_entries(spark, broadcast_rows):
    conf = {
        BROADCAST_ROWS_SETTING: broadcast_rows,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    edges = [(v, 100 + v) for v in range(20)] + [
        (100 + v % 20, v) for v in range(1000, 3000)
    ]
    adjacency_df = undirected_adjacency(
        make_edges_df(_create_session(spark, conf), edges)
    )
    adjacency_df = adjacency_df.selectExpr("*", "0 AS block")
    result_df = _anchored_boundaries(
        Neighborhood.around(adjacency_df.filter("id < 20"), adjacency_df)
    )
    assert max(_count_shuffled_rows(result_df)) < 100
    assert_rows(result_df, [(0, 100 + v, v) for v in range(20)])


def test_edges_between_different_boundaries_are_shuffled_only_once(spark):
    conf = {BROADCAST_ROWS_SETTING: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    left, right = range(100, 130), range(200, 230)
    edges = (
        [(0, v) for v in left]
        + [(1, w) for w in right]
        + [(v, w) for v in left for w in right]
    )
    # Blocks 0 and 64 collide in the block bitmask, but edge 100-300 lies within neither boundary.
    edges += plain.pairs("100-101 64-300 64-301 64-301 300-301 100-300")
    adjacency_df = undirected_adjacency(
        make_edges_df(_create_session(spark, conf), edges)
    )
    adjacency_df = adjacency_df.selectExpr("*", "int(id) AS block")
    result_df = boundary_edges(
        Neighborhood.around(adjacency_df.filter("id < 100"), adjacency_df)
    )
    assert sum(n_rows >= 900 for n_rows in _count_shuffled_rows(result_df)) == 1
    assert_rows(result_df, [(0, 100, 101, True), (64, 300, 301, False)])


def _are_files_sorted(df, *columns):
    tables = [pq.read_table(path, columns=list(columns)) for path in df.inputFiles()]
    return all(
        table == table.sort_by([(name, "ascending") for name in columns])
        for table in tables
    )


def test_subgraphs_are_sorted_before_replication(spark):
    edges = _generate_random_edges(300, 400)
    graph = plain.build_simple_graph(edges)
    distances = [
        (s, v, 0, n)
        for s in graph
        for v, n in plain.compute_distances(graph, s).items()
        if n <= 5
    ]
    with scratch_scope() as scope:
        result_df = paths.block_distances(_search_as_single_block(spark, edges))
        assert_rows(result_df, [row for row in distances if row[0] < row[1]])
        (subgraphs_df,) = (
            table.rows for table in scope.tables if "touches_core" in table.rows.columns
        )
        assert _are_files_sorted(subgraphs_df, "block", "low_id", "high_id")


def test_neighbor_degrees_reuse_triangle_adjacency_and_shuffle_each_edge_once(spark):
    edges = _generate_random_edges(300, 2000, hubs=[200])
    session = _create_session(spark, NO_BROADCAST_CONF)
    neighbors = plain.build_simple_graph(edges)
    graph = Graph.simple(make_edges_df(session, edges))
    triangles.triangles(graph)
    with scratch_scope() as scope:
        result_df = neighbor_degrees(graph)
        assert not scope.tables
    assert max(_count_shuffled_rows(result_df)) == graph.n_pairs
    degree_sums = {v: sum(len(neighbors[w]) for w in neighbors[v]) for v in neighbors}
    assert_rows(
        result_df,
        [(v, len(neighbors[v]), degree_sums[v] / len(neighbors[v])) for v in neighbors],
    )


@pytest.mark.parametrize("hot_rows", [100, 10_000])
def test_edges_join_counts_and_degrees_in_one_shuffle(spark, hot_rows):
    session = _create_session(
        spark, {**NO_BROADCAST_CONF, **TINY_TASK_CONF, HOT_ROWS_SETTING: hot_rows}
    )
    n_tasks = max(8, spark.sparkContext.defaultParallelism)
    edges = _generate_random_edges(100 * n_tasks, 200 * n_tasks, hubs=[200, 300])
    neighbors = plain.build_simple_graph(edges)
    graph = Graph.simple(make_edges_df(session, edges))
    result_df = triangles.edge_common_neighbors(graph)
    assert (
        sum(n_rows >= graph.n_pairs for n_rows in _count_shuffled_rows(result_df)) == 1
    )
    assert result_df.rdd.getNumPartitions() > n_tasks
    common_counts = [
        (v, w, len(neighbors[v] & neighbors[w]))
        for v in neighbors
        for w in neighbors[v]
        if v < w
    ]
    assert_rows(
        result_df,
        [
            (v, w, n, n / max(len(neighbors[v] | neighbors[w]) - 2, 1))
            for v, w, n in common_counts
        ],
    )


def test_graph_build_scales_parallelism_and_sorts_edges(spark, tmp_path):
    session = _create_session(spark, {**NO_BROADCAST_CONF, **TINY_TASK_CONF})
    n_tasks = max(8, spark.sparkContext.defaultParallelism)
    n = 900 * n_tasks
    disjoint_triangles_df = session.range(n).selectExpr(
        "id AS src", "id div 3 * 3 + (id + 1) % 3 AS dst"
    )
    disjoint_triangles_df.write.parquet(f"{tmp_path}/road_edges.parquet")
    graph = Tables(session, str(tmp_path)).road_graph()
    assert min(len(graph.edges.inputFiles()), len(graph.degrees.inputFiles())) > n_tasks
    assert _are_files_sorted(graph.edges, "low_id", "high_id")
    assert_rows(graph_profile(graph), [(n, n, n // 3, 2, 2.0, 2 / (n - 1), 1.0, 1.0)])
