"""Test that a store with segmented adjacency lists behaves like an unsegmented one."""

from __future__ import annotations

import random
from statistics import fmean

import pytest

from graphgauge.estimators import estimate_all, estimate_clustering, estimate_degree
from graphgauge.jobs.maintain import copy_store
from graphgauge.operators.adjacency import directed_adjacency, format_adjacency_lines
from graphgauge.operators.changes import apply_changes
from graphgauge.operators.sampling import assign_lists_to_blocks
from graphgauge.sources.files import new_output
from graphgauge.sources.literals import literal_table
from graphgauge.sources.schemas import CHANGES
from graphgauge.sources.store import open_store, write_store
from tests import plain
from tests.comparing import assert_rows

_rng = random.Random(8)
# A chain with chords and duplicate edges, plus one hub.
EDGES = [(v, v + _rng.randint(1, 3)) for v in [*range(1, 80)] * 2] + [
    (v, 0) for v in range(1, 40)
]


@pytest.fixture(scope="module")
def segmented(spark, tmp_path_factory):
    adjacency_df = directed_adjacency(plain.make_edges_df(spark, EDGES), segment_size=3)
    with new_output(spark, str(tmp_path_factory.mktemp("segmented"))) as folder:
        write_store(
            assign_lists_to_blocks(adjacency_df.selectExpr("*", "0 AS chunk"), 4),
            range(4),
            folder,
        )
    return open_store(spark, folder.path)


@pytest.fixture(scope="module")
def whole(spark, segmented, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("whole"))
    copy_store(segmented, path, "text")
    return open_store(spark, path)


def test_estimates_match_unsegmented_store(segmented, whole):
    expected = estimate_all(whole, 0.5)
    for name, estimate in estimate_all(segmented, 0.5).items():
        assert estimate.summary == pytest.approx(expected[name].summary)
        assert_rows(estimate.distribution, expected[name].distribution.collect())


def test_sampling_all_blocks_gives_exact_values(segmented):
    graph = plain.build_simple_graph(EDGES)
    assert estimate_degree(segmented, 1).summary["avg_degree"] == 2 * len(EDGES) / len(
        graph
    )
    expected = fmean(plain.coefficient(graph, vertex) for vertex in graph)
    assert estimate_clustering(segmented, 1).summary["avg_clustering"] == pytest.approx(
        expected
    )


def test_apply_changes_matches_unsegmented_store(spark, segmented, whole):
    changes = [(0, 7, "remove"), (0, 60, "add"), (99, 99, "add"), (*EDGES[50], "add")]
    rows = [
        (change_id, *change, "2025-01-01T00:00:00")
        for change_id, change in enumerate(changes)
    ]
    actual_df, expected_df = (
        apply_changes(
            store.read_blocks(), literal_table(spark, rows, CHANGES), store.blocks
        )
        for store in (segmented, whole)
    )
    assert_rows(
        format_adjacency_lines(actual_df, "block"),
        format_adjacency_lines(expected_df, "block").collect(),
    )
