"""Test queries against hand-computed results. The malformed input lines are synthetic."""

from __future__ import annotations

import random
from datetime import datetime
from math import sqrt

import pytest

from graphgauge.operators import accuracy, uncertainty
from graphgauge.operators.sampling import choose_random_blocks
from graphgauge.queries.catalog import all_queries
from graphgauge.sources.store import open_store
from tests.awkward import write_tables
from tests.comparing import assert_rows
from tests.plain import build_simple_graph, write_text_store

# A triangle with a pendant edge and a self-loop, plus a disconnected edge.
# One event is duplicated, and edge 1-2 is reciprocal.
FOLLOW_EVENTS = [
    (1, 1, 2, 1),
    (1, 1, 2, 1),
    (2, 2, 1, 2),
    (3, 2, 3, 1),
    (4, 1, 3, 3),
    (5, 3, 4, 3),
]
FOLLOW_EVENTS += [(6, 4, 4, 1), (7, 8, 9, 3), (8, None, 1, 1)]


def _enumerate_file_lines(**files: list[str]) -> list[tuple]:
    return [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]


TABLES = {
    "follow_events": [
        (*event, *[datetime(2024, month, 9)] * 2) for *event, month in FOLLOW_EVENTS
    ],
    "edge_lines": _enumerate_file_lines(
        a=["# c", "1 2", "", "1 2 x", "3 3", "1,2"], b=["2 1", "+01 2"]
    ),
    "adjacency_lines": _enumerate_file_lines(
        a=["1:2_o,3_o", "2:1_i", "3:9_o,2_o", "2:", "x"]
    ),
    "block_lines": [("0", "1:2_u,3_u,3_u"), ("0", "2:1_u,9_u"), ("1", "3:1_u,1_u")],
}


def test_path_estimator_misses_paths_pruned_or_outside_subgraph(spark, tmp_path):
    edges = "1-2 2-3 3-4 4-5 5-6 7-3 7-4 11-12 12-13 13-14 14-15"
    blocks = [[1, 6, 7, 11, 15], [2, 3, 4, 5, 12, 13, 14]]
    store = open_store(spark, write_text_store(tmp_path, edges, blocks))
    actual_df = accuracy.path_estimate_bias(store.read_blocks([0]), store.read_blocks())
    assert_rows(actual_df, [(3, 3, 2), (4, -1, 1), (5, -1, 1)])


@pytest.fixture
def four_blocks(spark, tmp_path):
    blocks_in_sample_order = zip(
        choose_random_blocks(range(4), 1.0), ([1, 2], [3], [4, 5], [6]), strict=True
    )
    blocks = [vertices for _, vertices in sorted(blocks_in_sample_order)]
    return open_store(spark, write_text_store(tmp_path, "1-2 2-3 1-3 3-4 5-6", blocks))


def test_standard_errors_from_two_of_four_blocks(four_blocks):
    # The two residuals sum to zero, so each standard error is |residual| * sqrt(2) / denominator.
    expected = [
        ("n_vertices", 6, 1),
        ("n_edges", 7, 1 / 2),
        ("n_triangles", 2, 1 / 3),
        ("avg_degree", 7 / 3, 2 / 9),
        ("avg_clustering", 7 / 9, 4 / 27),
        ("global_clustering", 0.6, 0.16),
    ]
    actual_df = uncertainty.estimates_with_errors(four_blocks, 0.5)
    assert_rows(
        actual_df, [(name, value, error * sqrt(2)) for name, value, error in expected]
    )


@pytest.mark.parametrize(("tolerance", "n_steps"), [(0.14, 1), (0.13, 3)])
def test_progressive_estimate_stops_within_tolerance(four_blocks, tolerance, n_steps):
    steps = [
        (2, 3, 7 / 3, sqrt(8) / 9),
        (3, 5, 9 / 5, sqrt(1.56) / 5),
        (4, 6, 5 / 3, 0),
    ]
    assert_rows(
        uncertainty.progressive_degree_estimate(four_blocks, tolerance, 2),
        steps[:n_steps],
    )


def test_held_out_labels_do_not_affect_link_scores(spark, tmp_path_factory):
    rng = random.Random(1)
    graph = build_simple_graph((v, v + rng.randint(1, 4)) for v in [*range(60)] * 2)
    lines = [
        ("0", f"{v}:{','.join(f'{w}_u' for w in sorted(graph[v]))}") for v in graph
    ]
    pairs = list(
        enumerate((v, v + step, step < 3) for v in range(50) for step in (1, 2, 9))
    )

    def compute_scores(flipped_fold):
        rows = [
            (n, a, b, linked != (n % 5 == flipped_fold)) for n, (a, b, linked) in pairs
        ]
        tables = {"block_lines": lines, "vertex_pairs": rows}
        path = write_tables(tmp_path_factory.mktemp("pairs"), tables)
        return dict(
            all_queries()["link_prediction"].run(spark, path).drop("held_out").collect()
        )

    baseline_scores = compute_scores(None)
    assert compute_scores(0) == pytest.approx(baseline_scores, abs=1e-9)
    assert compute_scores(1) != pytest.approx(baseline_scores, abs=1e-3)
