"""Test operators and estimators on small graphs with hand-computed expected values."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from graphgauge import estimators
from graphgauge.operators import adjacency, joint_degree, neighborhood, paths, sampling
from graphgauge.operators.graph import Graph
from graphgauge.operators.triangles import edge_common_neighbors
from graphgauge.sources.store import open_store
from tests.comparing import assert_rows
from tests.plain import make_edges_df, pairs, write_files, write_text_store

STAR_GRAPH = "1-2 4-1 1-3"
# Two triangles that share an edge, a bridge, a third triangle and a leaf.
KITE_GRAPH = "1-2 1-3 1-4 2-3 3-4 4-5 5-6 5-7 6-7 7-8"
ALL = list(range(1, 9))
SOME = [1, 5, 8]
REST = [2, 3, 4, 6, 7]


@pytest.fixture
def store_of(spark, tmp_path):
    """Provide a factory for two-block stores where a 0.5 ratio samples the ``core`` block."""

    def make_store(edges, core):
        non_core = sorted(
            {vertex for edge in pairs(edges) for vertex in edge} - set(core)
        )
        blocks = (
            [core, non_core]
            if sampling.sample_blocks([0, 1], 0.5) == [0]
            else [non_core, core]
        )
        return open_store(spark, write_text_store(tmp_path / "store", edges, blocks))

    return make_store


def _collect_adjacency_lines(adjacency_df):
    return [
        row.line
        for row in adjacency.format_adjacency_lines(adjacency_df)
        .orderBy("id")
        .collect()
    ]


def _get_summary_metrics(estimate, *names):
    return [estimate.summary[name] for name in names]


@pytest.mark.parametrize("segment_size", [1, 2, 1000])
def test_adjacency_lists_keep_duplicate_edges_and_self_loops(spark, segment_size):
    edges_df = make_edges_df(spark, "1-2 2-1 3-3 2-4")
    undirected_df = adjacency.undirected_adjacency(edges_df, segment_size=segment_size)
    assert _collect_adjacency_lines(undirected_df) == [
        "1:2_u,2_u",
        "2:1_u,1_u,4_u",
        "3:3_u,3_u",
        "4:2_u",
    ]
    directed_df = adjacency.directed_adjacency(edges_df, segment_size)
    assert _collect_adjacency_lines(directed_df) == [
        "1:2_o,2_i",
        "2:1_o,1_i,4_o",
        "3:3_o,3_i",
        "4:2_i",
    ]


def test_simplify_removes_duplicate_edges_and_self_loops(spark):
    adjacency_df = adjacency.undirected_adjacency(
        make_edges_df(spark, "1-2 2-1 3-3 2-4"), simplify=True
    )
    assert _collect_adjacency_lines(adjacency_df) == ["1:2_u", "2:1_u,4_u", "4:2_u"]


def test_edge_sampling_is_independent_of_segment_size(spark):
    edges_df = make_edges_df(
        spark, [(hub, leaf) for hub in range(5) for leaf in range(10, 40)]
    )
    unsegmented_df, segmented_df = (
        adjacency.undirected_adjacency(edges_df, segment_size=size)
        for size in (1000, 4)
    )
    assert_rows(
        sampling.sample_edges(segmented_df),
        sampling.sample_edges(unsegmented_df).collect(),
    )


@pytest.mark.parametrize(
    ("n_lists", "n_blocks", "sizes"),
    [
        (12, 4, [3, 3, 3, 3]),
        (10, 4, [3, 3, 3, 1]),
        (9, 4, [2, 2, 2, 3]),
        (6, 4, [2, 2, 2]),
        (1, 4, [1]),
        (14, 10, [1] * 9 + [5]),
    ],
)
def test_block_sizes(spark, n_lists, n_blocks, sizes):
    assigned_df = sampling.assign_blocks(
        spark.range(n_lists).withColumn("chunk", lit(0)), n_blocks
    )
    assert_rows(assigned_df.groupBy("block").count(), list(enumerate(sizes)))


def test_block_assignment_depends_only_on_seed(spark, strained):
    def collect_assignments(session, n_partitions, seed):
        vertices_df = session.range(0, 200, 1, n_partitions).selectExpr(
            "id", "id div 150 AS chunk"
        )
        return sorted(sampling.assign_blocks(vertices_df, 5, seed).collect())

    assert (
        collect_assignments(spark, 1, 1)
        == collect_assignments(strained, 7, 1)
        != collect_assignments(spark, 1, 2)
    )


@pytest.mark.parametrize(
    ("n_blocks", "ratio", "n_drawn"),
    [(10, 0.3, 3), (10, 0.25, 2), (100, 0.29, 28), (10, 7, 10)],
)
def test_sampled_block_count_is_truncated(n_blocks, ratio, n_drawn):
    sampled_blocks = sampling.sample_blocks(range(n_blocks), ratio)
    assert sampled_blocks == sampling.sample_blocks(range(n_blocks), 1)[:n_drawn]


@pytest.mark.parametrize("ratio", [0.05, 0, -1])
def test_empty_sample_is_rejected(ratio):
    with pytest.raises(ValueError, match="samples none"):
        sampling.sample_blocks(range(10), ratio)


def test_star_graph_estimates(store_of):
    estimates = estimators.estimate_all(store_of(STAR_GRAPH, [1, 2, 3, 4]), 0.5)
    assert_rows(estimates["degree"].distribution, [(1, 3), (3, 1)])
    metrics = _get_summary_metrics(
        estimates["degree"], "avg_degree", "density", "power_law_exponent"
    )
    assert metrics == pytest.approx([1.5, 0.5, 4.640957])
    assert _get_summary_metrics(
        estimates["clustering"], "avg_clustering", "global_clustering"
    ) == [0, 0]
    assert_rows(estimates["joint_degree"].table("assortativity"), [(1, 3, 1.0, -1.0)])
    assert_rows(estimates["path_lengths"].distribution, [(1, 0.5), (2, 0.5)])


@pytest.mark.parametrize(
    ("core", "degree", "clustering", "path_shares"),
    [
        (
            ALL,
            [5 / 2, 5 / 14, 2.162900],
            [13 / 24, 9 / 17],
            {1: 5 / 14, 2: 1 / 4, 3: 3 / 14, 4: 1 / 7, 5: 1 / 28},
        ),
        (SOME, [7 / 3, 1 / 3, 2.365359], [1 / 3, 1 / 2], {2: 2 / 3, 4: 1 / 3}),
        (
            REST,
            [13 / 5, 13 / 35, 5.110506],
            [2 / 3, 6 / 11],
            {1: 0.3, 2: 0.3, 3: 0.2, 4: 0.2},
        ),
    ],
)
def test_kite_graph_estimates(store_of, core, degree, clustering, path_shares):
    estimates = estimators.estimate_all(store_of(KITE_GRAPH, core), 0.5)
    metrics = _get_summary_metrics(
        estimates["degree"], "avg_degree", "density", "power_law_exponent"
    )
    assert metrics == pytest.approx(degree)
    metrics = _get_summary_metrics(
        estimates["clustering"], "avg_clustering", "global_clustering"
    )
    assert metrics == pytest.approx(clustering)
    assert_rows(estimates["path_lengths"].distribution, list(path_shares.items()))


def test_kite_graph_boundary(store_of):
    subgraph = estimators.sample_neighborhood(store_of(KITE_GRAPH, SOME), 0.5)
    assert_rows(
        subgraph.lists.filter("NOT is_core").select("id"),
        [(vertex,) for vertex in REST],
    )
    edges_df = neighborhood.boundary_edges(subgraph).drop("block")
    assert_rows(edges_df, [(2, 3, True), (3, 4, False), (6, 7, False)])


def test_kite_graph_common_neighbors(spark):
    common_neighbors_df = edge_common_neighbors(
        Graph.simple(make_edges_df(spark, KITE_GRAPH))
    ).drop("overlap")
    count_overrides = {(1, 3): 2, (4, 5): 0, (7, 8): 0}
    assert_rows(
        common_neighbors_df,
        [(*edge, count_overrides.get(edge, 1)) for edge in pairs(KITE_GRAPH)],
    )


def test_path_length_average_includes_empty_blocks(spark, tmp_path):
    store = open_store(spark, write_text_store(tmp_path, KITE_GRAPH, [SOME, REST, []]))
    distribution_df = estimators.estimate_path_lengths(store, 1).distribution
    assert_rows(distribution_df, [(1, 1 / 10), (2, 29 / 90), (3, 1 / 15), (4, 8 / 45)])


def test_source_sampling_preserves_path_distribution_on_ring(spark, tmp_path):
    ring = " ".join(f"{vertex}-{(vertex + 1) % 21}" for vertex in range(21))
    store = open_store(spark, write_text_store(tmp_path, ring, [list(range(21))]))
    assert 0 < paths.core_source_batches(store.read_blocks(), 0.3).count() < 21
    estimate = estimators.estimate_path_lengths(store, 1, max_hops=2, source_share=0.3)
    assert_rows(estimate.distribution, [(1, 0.1), (2, 0.1)])


def test_regular_graph_has_no_exponent_or_assortativity(spark, tmp_path):
    doubled_triangle = "1:2_u,2_u,3_u,3_u\n2:1_u,1_u,3_u,3_u\n3:1_u,1_u,2_u,2_u\n"
    store = open_store(spark, write_files(tmp_path, {"0": doubled_triangle}))
    estimates = estimators.estimate_all(store, 1)
    assert _get_summary_metrics(
        estimates["degree"], "avg_degree", "density", "power_law_exponent"
    ) == [4, 2, None]
    assert _get_summary_metrics(
        estimates["clustering"], "avg_clustering", "global_clustering"
    ) == [1, 1]
    assert estimates["joint_degree"].summary["assortativity"] is None


def test_assortativity_variants_differ_on_path_graph(spark):
    graph = Graph.with_repeats(make_edges_df(spark, "1-2 2-3 3-4"))
    distribution_df = joint_degree.joint_degree_distribution(
        joint_degree.exact_joint_degree_weights(graph)
    )
    assert_rows(
        joint_degree.degree_assortativity(distribution_df, 1.5), [(3, -1 / 3, -1 / 2)]
    )


@pytest.mark.parametrize(
    ("edges", "core", "options", "expected"),
    [
        ("1-2 2-3 3-4 4-5", [1, 5], {}, []),
        ("1-2 2-3 3-4 4-5", [1, 2, 4], {"max_hops": 2}, [(1, 2, 1), (2, 4, 2)]),
        ("1-2 2-3 3-4 4-5 5-6 7-3 7-4", [1, 6, 7], {}, [(1, 7, 3), (6, 7, 3)]),
        (
            "1-2 2-3 3-4 4-5 5-6 7-3 7-4",
            [1, 6, 7],
            {"prune": False},
            [(1, 6, 5), (1, 7, 3), (6, 7, 3)],
        ),
    ],
    ids=[
        "path leaves the subgraph",
        "hop limit",
        "pruning cuts a path",
        "without pruning",
    ],
)
def test_path_search_respects_limits(store_of, edges, core, options, expected):
    subgraph = estimators.sample_neighborhood(store_of(edges, core), 0.5)
    source_batches_df = paths.core_source_batches(subgraph.core)
    distances_df = paths.block_distances(
        paths.bounded_distances(subgraph, source_batches_df, **options)
    )
    assert_rows(distances_df.drop("block"), expected)
