"""Checks for queries with no SQL equivalent. Each takes the result rows and the tables path."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import fmean, pstdev

import pytest
from pyspark.sql import Row, SparkSession

from graphgauge.functions.hashing import DEFAULT_SEED, seeded_random_int
from graphgauge.queries import degrees, sql
from graphgauge.sources.literals import literal_table
from tests import plain
from tests.comparing import assert_rows, run_sql


def _select(path: str, *parts: str) -> list[tuple]:
    return run_sql(sql.with_ctes(*parts) if len(parts) > 1 else parts[0], path)[1]


def _follow_graph(path: str) -> plain.AdjacencyMap:
    return plain.build_simple_graph(_select(path, "SELECT src, dst FROM follow_events"))


def _follow_degrees(path: str) -> list[int]:
    rows = _select(
        path, sql.FOLLOW_EDGES, sql.END_DEGREES, "SELECT degree FROM degrees"
    )
    return [degree for (degree,) in rows]


def core_numbers(rows: list[Row], path: str) -> None:
    graph = _follow_graph(path)
    assert_rows(
        rows,
        [(v, len(graph[v]), k) for v, k in plain.compute_core_numbers(graph).items()],
    )


def diameter_bounds(rows: list[Row], path: str) -> None:
    graph = _follow_graph(path)
    sizes = plain.compute_neighborhood_sizes(graph)
    assert sum(row.n_vertices for row in rows) == len(graph)
    for row in rows:
        members = plain.compute_distances(graph, row.component)
        diameter = sum(any(size[v] < len(members) for v in members) for size in sizes)
        assert (row.component, row.n_vertices) == (min(members), len(members))
        assert row.lower_bound <= diameter <= row.upper_bound <= 2 * row.lower_bound
        assert row.upper_bound < row.n_vertices


def approx_hop_plot(rows: list[Row], path: str) -> None:
    graph = _follow_graph(path)
    n, sizes, rows = len(graph), plain.compute_neighborhood_sizes(graph), sorted(rows)
    assert [row.hops for row in rows] == ([1, 2, 3, 4, 5] if graph else [])
    assert [row.n_pairs for row in rows] == sorted(row.n_pairs for row in rows)
    for row in rows:
        exact_pairs = sum(sizes[min(row.hops, len(sizes) - 1)].values()) - n
        assert row.n_pairs == pytest.approx(exact_pairs, rel=0.15)
        assert row.n_vertices == n and row.n_pairs <= n * (n - 1)


def approx_clustering_by_degree(rows: list[Row], path: str) -> None:
    graph = _follow_graph(path)
    classes = defaultdict(list)
    for vertex, neighbors in graph.items():
        classes[1 << (len(neighbors).bit_length() - 1)].append(
            plain.coefficient(graph, vertex)
        )
    assert_rows(
        [row[:2] for row in rows],
        [(key, len(values)) for key, values in classes.items()],
    )
    for row in rows:
        tolerance = 0.02 if row.degree_class > 1 else 0
        assert abs(row.avg_clustering - fmean(classes[row.degree_class])) <= tolerance


def approx_graph_size(rows: list[Row], path: str) -> None:
    months = defaultdict(list, all=[])
    for src, dst, loaded_at in _select(
        path, "SELECT src, dst, loaded_at FROM follow_events"
    ):
        if None not in (src, dst):
            for month in (f"{loaded_at:%Y-%m}", "all"):
                months[month].append(frozenset((src, dst)))
    assert_rows(
        [row[:2] for row in rows],
        [(month, len(pairs)) for month, pairs in months.items()],
    )
    for row in rows:
        edges = set(months[row.load_month])
        assert row.n_edges == pytest.approx(len(edges), rel=0.05, abs=2)
        assert row.n_vertices == pytest.approx(
            len(set().union(*edges)), rel=0.05, abs=2
        )


def approx_degree_quantiles(rows: list[Row], path: str) -> None:
    all_degrees = _follow_degrees(path)
    tolerance = 0.0005 * len(all_degrees) + 1
    assert sorted(row.quantile for row in rows) == (
        list(degrees.QUANTILES) if all_degrees else []
    )
    for row in rows:
        assert row.degree in all_degrees
        assert (
            sum(d < row.degree for d in all_degrees)
            <= row.quantile * len(all_degrees) + tolerance
        )
        assert (
            sum(d <= row.degree for d in all_degrees)
            >= row.quantile * len(all_degrees) - tolerance
        )


def approx_degree_cdf(rows: list[Row], path: str) -> None:
    all_degrees = _follow_degrees(path)
    assert sorted(row.max_degree for row in rows) == (
        list(degrees.CDF_LIMITS) if all_degrees else []
    )
    for row in rows:
        assert abs(row.n_sampled - len(all_degrees) / 5) <= 2 * math.sqrt(
            len(all_degrees)
        )
        exact_fraction = fmean(d <= row.max_degree for d in all_degrees)
        assert abs(row.fraction - exact_fraction) <= 2.5 / math.sqrt(row.n_sampled)


def vertex_roles(rows: list[Row], path: str) -> None:
    graph = _follow_graph(path)
    assert_rows(
        [row[:4] for row in rows],
        [
            (
                v,
                len(neighbors),
                plain.coefficient(graph, v),
                fmean(len(graph[w]) for w in neighbors),
            )
            for v, neighbors in graph.items()
        ],
    )
    assert {row.role_no for row in rows} <= set(range(5))
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})
    features = [
        (math.log(r.degree), r.coefficient, math.log(r.neighbor_degree)) for r in rows
    ]
    unexplained_variance = []
    for values in zip(*features, strict=True):
        by_role = defaultdict(list)
        for row, value in zip(rows, values, strict=True):
            by_role[row.role_no].append(value)
        within_sum_squares = sum(
            len(group) * pstdev(group) ** 2 for group in by_role.values()
        )
        unexplained_variance.append(
            within_sum_squares / (len(values) * pstdev(values) ** 2)
        )
    assert sum(unexplained_variance) <= len(unexplained_variance) / 2


def link_prediction(rows: list[Row], path: str) -> None:
    labels = dict(
        _select(path, "SELECT pair_id, linked_later FROM vertex_pairs WHERE src <> dst")
    )
    assert_rows(
        [row[:2] for row in rows], [(pair_id, pair_id % 5 == 0) for pair_id in labels]
    )
    assert all(0 <= row.score <= 1 for row in rows)
    positives, negatives = (
        [row.score for row in rows if row.held_out and labels[row.pair_id] is label]
        for label in (True, False)
    )
    if min(len(positives), len(negatives)) >= 50:
        assert (
            fmean((a > b) + (a == b) / 2 for a in positives for b in negatives) >= 0.75
        )


def merged_lists(path: str) -> dict[int, str]:
    """Return each non-empty adjacency list as text, with the pending edge changes applied."""
    lists = defaultdict(list)
    entries_sql = "SELECT id, neighbor, label FROM entries ORDER BY entry_no"
    for vertex, neighbor, label in _select(path, sql.STORED_LISTS, entries_sql):
        lists[vertex].append((neighbor, label))
    states = _select(
        path, sql.EDGE_STATES, "SELECT low_id, high_id, present FROM states"
    )
    for low, high, present in states:
        for vertex, other in ((low, high), (high, low)):
            lists[vertex] = [entry for entry in lists[vertex] if entry[0] != other]
        if present:
            lists[low].append((high, "u"))
            lists[high].append((low, "u"))
    return {
        vertex: f"{vertex}:"
        + ",".join(f"{n}_{x}" for n, x in sorted(entries, key=lambda e: e[0]))
        for vertex, entries in lists.items()
        if entries
    }


def merge_edge_changes(rows: list[Row], path: str) -> None:
    old_blocks = dict(_select(path, sql.STORED_LISTS, "SELECT id, block FROM lists"))
    blocks = {
        block for (block,) in _select(path, sql.BLOCKS, "SELECT block FROM blocks")
    }
    expected = [
        (v, line.count("_"), line, old_blocks.get(v))
        for v, line in merged_lists(path).items()
    ]
    assert_rows([row[:4] for row in rows], expected)
    assert all(
        row.block in blocks and row.old_block in (None, row.block) for row in rows
    )
    new_vertex_counts = Counter(row.block for row in rows if row.old_block is None)
    assert len(new_vertex_counts) >= min(new_vertex_counts.total(), len(blocks)) / 3


def _assert_estimates(
    rows: list[Row], value_col: str, expected: dict[tuple, float | None]
) -> None:
    actual = {}
    for row in rows:
        point = tuple(
            float(part.partition("=")[2]) for part in row.point.split(",") if part
        )
        actual[row.estimator, row.measure, point] = row[value_col]
    assert len(actual) == len(rows)
    assert {key: actual[key] for key in expected} == pytest.approx(expected)
    assert all(key in expected for key, value in actual.items() if key[2] and value)


def _merged_store(path: str) -> str:
    """Return a CTE that overrides ``block_lines`` with the pending edge changes applied."""
    lines = merged_lists(path)
    block_by_vertex = dict(
        _select(path, sql.STORED_LISTS, "SELECT id, block FROM lists")
    )
    changed = _select(
        path, sql.EDGE_STATES, "SELECT unnest([low_id, high_id]) FROM states"
    )
    for vertex in (
        block_by_vertex.keys() - lines.keys() - {vertex for (vertex,) in changed}
    ):
        lines[vertex] = f"{vertex}:"
    if not lines:
        return ""
    blocks = sorted(
        block for (block,) in _select(path, sql.BLOCKS, "SELECT block FROM blocks")
    )
    new_df = literal_table(
        SparkSession.active(),
        [(v,) for v in lines.keys() - block_by_vertex],
        "id bigint",
    )
    assignments = new_df.select(
        "id", seeded_random_int(len(blocks), "place", DEFAULT_SEED, "id")
    ).collect()
    block_by_vertex |= {
        vertex: blocks[block_index] for vertex, block_index in assignments
    }
    values = ", ".join(
        f"('{block_by_vertex[vertex]}', '{line}')" for vertex, line in lines.items()
    )
    return f"WITH block_lines(file_name, line) AS MATERIALIZED (VALUES {values})"
