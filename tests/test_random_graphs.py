"""Compare whole-graph operators with brute force on graphs that exercise uncommon code paths."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from graphgauge.operators import cores, degree, learning, paths
from graphgauge.operators.adjacency import undirected_adjacency
from graphgauge.operators.components import connected_components
from graphgauge.operators.cooccurrence import (
    count_cooccurrence_triangles,
    filter_multi_member_groups,
)
from graphgauge.operators.cores import core_numbers
from graphgauge.operators.distances import pair_distances
from graphgauge.operators.graph import Graph
from graphgauge.operators.neighborhood import Neighborhood
from graphgauge.operators.traversal import (
    breadth_first_search,
    batch_sources,
    explode_sources,
)
from graphgauge.sources.literals import literal_table
from tests import plain
from tests.comparing import assert_rows
from tests.plain import make_edges_df


def _generate_sparse_graph_with_hubs(seed: int, n: int = 150) -> list[tuple[int, int]]:
    rng = random.Random(seed)
    local_edges = [(v, v + rng.randint(1, 4)) for v in rng.choices(range(n), k=n + 30)]
    return local_edges + [
        (hub, rng.randrange(n)) for hub in (-1, -2) for _ in range(15)
    ]


@pytest.mark.parametrize(
    ("max_hops", "landmark_degree"), [(5, 6), (4, 1), (1, 6), (3, 1000)]
)
def test_pair_distances(strained, max_hops, landmark_degree):
    edges = _generate_sparse_graph_with_hubs(max_hops)
    graph = plain.build_simple_graph(edges)
    query_pairs = [
        (src, dst) for src in (-1, 3, 40, 41, 999) for dst in range(-2, 150, 2)
    ]
    result_df = pair_distances(
        Graph.simple(make_edges_df(strained, edges)),
        make_edges_df(strained, query_pairs),
        max_hops,
        landmark_degree,
    )
    distances = [
        plain.compute_distances(graph, src).get(dst, math.inf)
        for src, dst in query_pairs
    ]
    expected_hops = [hops if hops <= max_hops else None for hops in distances]
    assert_rows(
        result_df,
        [(*pair, hops) for pair, hops in zip(query_pairs, expected_hops, strict=True)],
    )


def test_bfs_tracks_distances_per_source_in_large_batch(spark):
    edges = _generate_sparse_graph_with_hubs(1, 400)
    neighbors = plain.build_simple_graph(edges)
    graph = Graph.simple(make_edges_df(spark, edges))
    source_batches = batch_sources(graph.degrees, 192)
    result_df = explode_sources(
        breadth_first_search(graph.arcs, source_batches, graph.hubs, 3), source_batches
    )
    distances = [
        (v, hops, s)
        for s in neighbors
        for v, hops in plain.compute_distances(neighbors, s).items()
    ]
    assert_rows(result_df, [row for row in distances if row[1] <= 3])


def test_path_length_counts_with_hubs_and_sampled_sources(strained):
    edges = _generate_sparse_graph_with_hubs(6)
    adjacency_df = undirected_adjacency(make_edges_df(strained, edges), segment_size=4)
    neighborhood = Neighborhood.whole(adjacency_df.selectExpr("*", "0 AS block"))
    source_batches = paths.core_source_batches(neighborhood.core, source_share=0.4)
    assert neighborhood.hubs
    graph = plain.build_simple_graph(edges)
    expected = Counter(
        h
        for row in source_batches.collect()
        for h in plain.compute_distances(graph, row.id).values()
    )
    counts_df = paths.path_length_counts(neighborhood, source_batches, max_hops=4)
    assert_rows(counts_df, [(0, hops, expected[hops]) for hops in range(1, 5)])


def test_connected_components_of_long_paths(spark):
    edges_df = (
        spark.range(3000).filter("id <> 999").selectExpr("id AS src", "id + 1 AS dst")
    )
    expected = [(v, 0, 1000) if v < 1000 else (v, 1000, 2001) for v in range(3001)]
    assert_rows(connected_components(Graph.simple(edges_df)), expected)


def test_core_numbers_with_long_update_cascade(spark):
    clique = list(itertools.combinations(range(20), 2))
    ladder = [(v, v + step) for v in range(18, 30) for step in (1, 2, 3)]
    graph = plain.build_simple_graph(clique + ladder)
    result_df = core_numbers(Graph.simple(make_edges_df(spark, clique + ladder)))
    assert_rows(
        result_df.drop("degree"), list(plain.compute_core_numbers(graph).items())
    )


def test_core_numbers_converge_quickly_on_long_path(spark, monkeypatch):
    path_edges_df = spark.range(10_000).selectExpr("id AS src", "id + 1 AS dst")
    edges_df = path_edges_df.union(
        make_edges_df(spark, itertools.combinations(range(-9, 1), 2))
    )
    save_calls, original_save = [], cores.save
    monkeypatch.setattr(
        cores,
        "save",
        lambda rows, **kwargs: save_calls.append(1) or original_save(rows, **kwargs),
    )
    result_df = core_numbers(Graph.simple(edges_df))
    assert_rows(
        result_df.drop("degree"), [(v, 9 if v <= 0 else 1) for v in range(-9, 10_001)]
    )
    assert len(save_calls) < 20


def test_core_numbers_when_upper_bound_exceeds_all_neighbor_bounds(spark):
    # The large clique stops the full passes early, leaving very loose upper bounds in the small graphs.
    rng = random.Random(5)
    edges = list(itertools.combinations(range(-250, 0), 2))
    for start_id in range(0, 3000, 20):
        edges += [
            rng.sample(range(start_id, start_id + 20), 2)
            for _ in range(rng.randint(10, 60))
        ]
    result_df = core_numbers(Graph.simple(make_edges_df(spark, edges)))
    assert_rows(
        result_df.drop("degree"),
        list(plain.compute_core_numbers(plain.build_simple_graph(edges)).items()),
    )


@pytest.mark.parametrize(
    ("largest_expanded", "every"), [(1, 1), (4, 1), (100, 1), (4, 9)]
)
def test_cooccurrence_is_exact_for_any_size_limit(strained, largest_expanded, every):
    rng = random.Random(3)
    groups = [
        rng.sample(range(70), size)
        for size in [1, 2, 2, 3, 3, 4] * 12 + [6, 8, 12, 15, 30]
    ]
    rows = [(group_id, v) for group_id, members in enumerate(groups) for v in members]
    rows += [rows[5], (None, 1), (1, None)]
    members_df = filter_multi_member_groups(
        literal_table(strained, rows, "group_id int, id int")
    )
    target_ids_df = members_df.select("id").filter(f"id % {every} = 0").distinct()
    graph = plain.build_simple_graph(
        e for members in groups for e in itertools.combinations(members, 2)
    )
    assert_rows(
        count_cooccurrence_triangles(members_df, target_ids_df, largest_expanded),
        [
            (v, len(graph[v]), plain.count_closed_triplets(graph, v))
            for v in graph
            if v % every == 0
        ],
    )


def test_cooccurrence_in_large_overlapping_groups(spark):
    rng, n_parts = random.Random(4), 5000
    groups = [rng.sample(range(n_parts), rng.randint(500, 2000)) for _ in range(15)]
    groups += [rng.sample(range(n_parts), 3) for _ in range(300)]
    adjacency = np.zeros((n_parts, n_parts), np.float32)
    for group in groups:
        adjacency[np.ix_(group, group)] = 1
    np.fill_diagonal(adjacency, 0)
    target_ids = [part for part in range(0, n_parts, 10) if adjacency[part].any()]
    closed_triplets = (adjacency[target_ids] @ adjacency * adjacency[target_ids]).sum(
        axis=1, dtype=np.int64
    )

    rows = [(group_id, part) for group_id, group in enumerate(groups) for part in group]
    members_df = filter_multi_member_groups(
        literal_table(spark, rows, "group_id int, id int")
    )
    result_df = count_cooccurrence_triangles(
        members_df, members_df.filter("id % 10 = 0").select("id").distinct()
    )
    assert_rows(
        result_df,
        list(
            zip(
                target_ids,
                adjacency[target_ids].sum(axis=1),
                closed_triplets,
                strict=True,
            )
        ),
    )


def test_power_law_tail_fit_across_multiple_tiles(spark):
    counts = {d: 1 + 10**6 // d**2 for d in range(1, 2300)}
    histogram_df = literal_table(
        spark, counts.items(), "degree bigint, n_vertices bigint"
    )
    fits = {
        row.cutoff: row for row in degree.power_law_tail_fit(histogram_df).collect()
    }
    reverse_cumsum = itertools.accumulate(reversed(counts.values()))
    tail_counts = dict(zip(reversed(counts), reverse_cumsum, strict=True))
    for cutoff in (1, 251, 252, 1275, 1276, 2250):
        log_sum = sum(
            n * math.log(d / cutoff) for d, n in counts.items() if d >= cutoff
        )
        exponent = 1 + tail_counts[cutoff] / log_sum
        ccdf_errors = [
            abs(n / tail_counts[cutoff] - (d / cutoff) ** (1 - exponent))
            for d, n in tail_counts.items()
            if d >= cutoff
        ]
        assert fits[cutoff][1:4] == pytest.approx(
            (tail_counts[cutoff], exponent, max(ccdf_errors))
        )


def test_pair_features(strained):
    edges = _generate_sparse_graph_with_hubs(2, 40)
    graph = plain.build_simple_graph(edges)
    query_pairs = [(low, high) for low in (-2, -1, 5) for high in (*range(6, 30), 999)]
    expected = []
    for low, high in query_pairs:
        low_nbrs, high_nbrs = graph.get(low, set()), graph.get(high, set())
        adamic_adar = sum(1 / math.log(len(graph[v])) for v in low_nbrs & high_nbrs)
        expected.append(
            (
                low,
                high,
                *sorted((len(low_nbrs), len(high_nbrs))),
                len(low_nbrs & high_nbrs),
                adamic_adar,
            )
        )
    graphs = (
        Graph.simple(make_edges_df(strained, rows)) for rows in (edges, query_pairs)
    )
    assert_rows(learning.pair_features(*graphs), expected)


def test_link_scores_are_symmetric_and_fall_back_to_base_rate(spark):
    graph = Graph.simple(make_edges_df(spark, _generate_sparse_graph_with_hubs(4)))
    rows = [(v, v + step, step < 3) for v in range(60) for step in (1, 2, 30, 50)]
    swapped_rows = [(dst, src, None) for src, dst, _ in rows]
    pairs_df = literal_table(
        spark, rows + swapped_rows, "src bigint, dst bigint, linked boolean"
    )
    predictions = learning.predict_links(graph, pairs_df, "linked").collect()
    scores = {(row.src, row.dst): row.score for row in predictions}
    assert all(scores[src, dst] == scores[dst, src] for src, dst, _ in rows)
    assert len(set(scores.values())) > 10

    single_class_df = learning.predict_links(graph, pairs_df.filter("linked"), "linked")
    assert {row.score for row in single_class_df.collect()} == {121 / 122}
    assert learning.area_under_roc(single_class_df, "linked") is None


def test_area_under_roc_counts_ties_as_half(spark):
    rows = [(0.9, True), (0.5, True), (0.5, False), (0.1, False), (0.7, None)]
    scored_df = literal_table(spark, rows, "score double, linked boolean")
    assert learning.area_under_roc(scored_df, "linked") == pytest.approx(3.5 / 4)


@pytest.mark.parametrize(("edges", "n_roles"), [("1-2 2-3 1-3", 1), ("1-2 1-3 1-4", 2)])
def test_vertex_roles_with_fewer_distinct_feature_vectors_than_roles(
    spark, edges, n_roles
):
    roles_df = learning.vertex_roles(Graph.simple(make_edges_df(spark, edges)), 5)
    assert roles_df.select("role_no").distinct().count() == n_roles
