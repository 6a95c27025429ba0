"""Tests for scalability: skew handling, scan pruning and shared scratch storage."""

from __future__ import annotations

import contextlib
import io
import re
from collections import Counter
from itertools import combinations
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from graphgauge.operators import traversal
from graphgauge.operators.adjacency import directed_adjacency, select_vertices
from graphgauge.operators.degree import degree_distribution
from graphgauge.operators.distances import all_pairs_path_lengths
from graphgauge.operators.graph import Graph
from graphgauge.operators.neighborhood import fetch_adjacency
from graphgauge.operators.sampling import assign_lists_to_blocks
from graphgauge.operators.triangles import triangles, triangles_for_edges
from graphgauge.plans import scratch
from graphgauge.plans.broadcast import BROADCAST_ROWS_SETTING, prefilter_by_ids
from graphgauge.plans.concurrency import run_concurrently
from graphgauge.plans.ranking import global_rank, running_total
from graphgauge.plans.skew import HOT_ROWS_SETTING, HotKeys
from graphgauge.queries import samples
from graphgauge.queries.tables import Tables
from graphgauge.sources.store import open_store
from tests.comparing import assert_rows
from tests.plain import make_edges_df


def _get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


@pytest.fixture(scope="module")
def skewed(strained):
    """Return a DataFrame in which 90% of the rows have key 0."""
    return strained.range(3000).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "id AS value"
    )


def test_hot_key_is_spread_across_partitions(strained, skewed):
    hot_keys = HotKeys.of(skewed, "key")
    joined_df = hot_keys.join(skewed, strained.range(3000).toDF("key"), "key")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert list(hot_keys.pieces) == [0]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 1500


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained, skewed, how):
    small_df = strained.range(40).selectExpr("id div 2 * 30 AS key", "id AS other")
    large_df = skewed.union(strained.sql("SELECT bigint(null), -1L"))
    salted_df = HotKeys({0: 3, 10: 2}).join(large_df, small_df, "key", how)
    assert_rows(salted_df, large_df.join(small_df, "key", how).collect())


def test_more_shuffle_partitions_salt_more_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    hot_keys = HotKeys.from_counts(session.range(3000).selectExpr("id", "1000000 AS n"))
    assert len(hot_keys.pieces) == 3000
    assert [df.count() for df in hot_keys.split(session.range(3010), "id")] == [
        10,
        3000,
    ]


def test_traversal_shuffles_arcs_only_once(strained):
    arcs_df = scratch.materialize(
        strained.range(100).selectExpr("id", "id + 1 AS neighbor")
    )
    with contextlib.closing(
        traversal._CachedArcs(arcs_df, HotKeys({0: 2}), ())
    ) as cached_arcs:
        for start_id in (0, 10):
            outgoing_df = cached_arcs.leaving(
                strained.range(start_id, start_id + 10), 10
            )
            assert len(outgoing_df.collect()) == 10
    final_plan = (
        outgoing_df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
    )
    assert (
        len(re.findall("Exchange hashpartitioning.*ENSURE_REQUIREMENTS", final_plan))
        == 1
    )


def _count_rows_written(action):
    with scratch.scratch_scope() as scope:
        return action(), sum(table.n_rows for table in scope.tables)


@pytest.mark.parametrize("n_hubs", [2, 5])
def test_search_state_grows_linearly_with_multiple_hubs(spark, n_hubs):
    def measure_rows_written(n_leaves):
        # The hubs form a clique, and each hub has its own leaves.
        leaf_edges_df = spark.range(n_hubs * n_leaves).selectExpr(
            "id", f"-1 - id % {n_hubs}"
        )
        hub_edges_df = make_edges_df(spark, combinations(range(-n_hubs, 0), 2))
        graph = Graph.simple(hub_edges_df.union(leaf_edges_df))
        counts, n_rows = _count_rows_written(
            lambda: all_pairs_path_lengths(graph, 3).collect()
        )
        assert {row.hops: row.n_pairs for row in counts} == {
            1: n_hubs * (2 * n_leaves + n_hubs - 1),
            2: n_hubs * n_leaves * (n_leaves - 1 + 2 * (n_hubs - 1)),
            3: n_hubs * (n_hubs - 1) * n_leaves**2,
        }
        return n_rows

    assert measure_rows_written(8000) < 4.5 * measure_rows_written(2000)


def test_new_hub_edges_process_only_incident_triangles(spark):
    # A wheel graph with 5000 spokes. Two adjacent spokes and the rim edge between them are new.
    wheel_df = spark.range(1, 5001).selectExpr(
        "stack(2, 0L, id, id, id + 1) AS (low_id, high_id)"
    )
    is_new = "low_id IN (0, 70) AND high_id IN (70, 71)"
    actual, n_rows = _count_rows_written(
        lambda: triangles_for_edges(wheel_df, is_new).collect()
    )
    assert sorted(sorted(row[:3]) for row in actual) == [
        [0, 69, 70],
        [0, 70, 71],
        [0, 71, 72],
    ]
    assert n_rows < 30


def test_running_total_with_hot_keys(skewed):
    def compute_totals(hot_keys):
        return running_total(skewed, "key", ["value"], col("value"), hot_keys)

    assert_rows(
        compute_totals(HotKeys({0: 3, 10: 3})), compute_totals(HotKeys()).collect()
    )


def test_global_rank_spans_partitions(strained):
    ranked_df = global_rank(
        strained.range(500).selectExpr("-3 * id AS id"), ["id"], "rank"
    )
    assert len(_get_input_files(ranked_df)) == 3
    assert_rows(ranked_df, [(-3 * (499 - rank), rank) for rank in range(500)])


def test_hub_adjacency_rows_respect_segment_size(strained):
    edges_df = strained.range(900).selectExpr("0L AS src", "greatest(id, 600) AS dst")
    segments = (
        directed_adjacency(edges_df, 100).filter("id = 0").orderBy("start").collect()
    )
    assert [(row.start, len(row.neighbors)) for row in segments] == [
        (100 * n, 100) for n in range(9)
    ]
    assert [n for row in segments for n in row.neighbors] == [
        max(n, 600) for n in range(900)
    ]


@pytest.fixture(scope="module")
def star(spark):
    """Return the edges of a star graph, in a session with a skew threshold of a few kilobytes."""
    session = spark.newSession()
    for key, value in {
        HOT_ROWS_SETTING: "5000",
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    }.items():
        session.conf.set(key, value)
    return session.range(40_000).selectExpr("0L AS src", "xxhash64(id) AS dst")


@pytest.mark.parametrize("step", ["fetch", "deal"])
def test_hub_segments_are_spread_across_tasks(star, step):
    adjacency_df = scratch.materialize(
        directed_adjacency(star).filter("id % 100 = 0").repartition(8)
    )
    if step == "fetch":
        result_df = fetch_adjacency(
            select_vertices(adjacency_df).select("id"), adjacency_df
        )
    else:
        result_df = assign_lists_to_blocks(adjacency_df.withColumn("chunk", lit(0)), 8)
    rows = result_df.withColumn("task", spark_partition_id()).collect()
    segments_per_task = Counter(row.task for row in rows if row.id == 0)
    assert segments_per_task.total() == 40 and max(segments_per_task.values()) <= 20


@pytest.mark.parametrize(
    ("n_wanted", "most_kept"), [(50, 50), (500, 2500), (5000, 20_000)]
)
def test_prefilter_reduces_rows_without_large_broadcast(spark, n_wanted, most_kept):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, "50")
    lookup_ids = scratch.save(session.range(0, 3 * n_wanted, 3))
    retained_ids = {
        row.id for row in prefilter_by_ids(session.range(20_000), lookup_ids).collect()
    }
    assert (
        retained_ids >= set(range(0, 3 * n_wanted, 3))
        and len(retained_ids) <= most_kept
    )


def test_adjacency_lists_replicated_per_neighbor_are_never_broadcast(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, "0")
    clique_df = session.range(100).selectExpr("id div 10 AS src", "id % 10 AS dst")
    triangles_df = triangles(Graph.simple(clique_df))
    assert "Broadcast" not in _get_query_plan(triangles_df)
    assert triangles_df.count() == 120


def test_block_filter_is_pushed_down_to_scan(spark, sample_path):
    plan = _get_query_plan(samples.sample_vertices(spark, sample_path))
    assert re.search(r"PushedFilters: .*In\(file_name", plan)
    assert "Exchange" not in plan


def test_degree_scan_prunes_columns_and_partitions(spark, awkward_path):
    store = open_store(spark, Tables(spark, awkward_path).store_copy())
    histogram_df = degree_distribution(select_vertices(store.read_blocks([8, 10])))
    assert "ReadSchema: struct<degree:bigint,start:bigint>" in _get_query_plan(
        histogram_df
    )
    assert {file.parent.name for file in _get_input_files(histogram_df)} == {
        "block=8",
        "block=10",
    }


def test_scratch_tables_persist_in_shared_directory_until_scope_exits(spark):
    unscoped_files = _get_input_files(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope():
        (scoped_files,) = run_concurrently(
            spark, lambda: _get_input_files(scratch.materialize(spark.range(3)))
        )
        assert all(file.exists() for file in scoped_files)
    shared_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert unscoped_files and all(
        file.exists() and file.is_relative_to(shared_dir) for file in unscoped_files
    )
    assert scoped_files and not any(file.exists() for file in scoped_files)


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_scratch_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
