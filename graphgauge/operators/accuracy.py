"""Measure the error of block-sampled estimates, to help choose a sampling ratio.

Each analysis aggregates the store by block once. Samples are then unions of those aggregates, so
additional ratios and seeds need no extra pass over the graph.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    lit,
    sqrt,
    struct,
    try_divide,
)

from graphgauge.functions.bitsets import BitSets
from graphgauge.functions.hashing import DEFAULT_SEED
from graphgauge.operators import degree
from graphgauge.operators.adjacency import adjacency_to_arcs, select_vertices
from graphgauge.operators.block_search import BlockSearch
from graphgauge.operators.clustering import local_clustering, count_core_triangles
from graphgauge.operators.graph import Graph
from graphgauge.operators.joint_degree import edge_degree_pairs, aggregate_arc_weights
from graphgauge.operators.neighborhood import Neighborhood
from graphgauge.operators.pair_counts import (
    Distances,
    choose_landmarks,
    weighted_levels,
)
from graphgauge.operators.paths import MAX_HOPS, bounded_distances, core_source_batches
from graphgauge.operators.sampling import (
    block_sampling_order,
    sampled_block_count,
    sample_edges,
)
from graphgauge.operators.traversal import arcs_to_targets
from graphgauge.plans.concurrency import run_concurrently
from graphgauge.plans.ranking import global_cumulative_window
from graphgauge.plans.scratch import materialize, save
from graphgauge.sources.literals import literal_table
from graphgauge.sources.store import BlockStore

UNSEEN_HOPS = -1


def _build_ratio_table(store: BlockStore, ratios: Sequence[float]) -> DataFrame:
    """Return ``ratio, n_blocks``: the number of blocks sampled at each distinct ratio."""
    rows = [
        (ratio, sampled_block_count(len(store.blocks), ratio)) for ratio in set(ratios)
    ]
    return literal_table(store.spark, rows, "ratio double, n_blocks int")


def _sample_trial_blocks(
    store: BlockStore, ratios: Sequence[float], seeds: Sequence[int]
) -> DataFrame:
    """Return ``ratio, seed, block`` for the blocks sampled with each ratio and seed."""
    sample_sizes = [
        f"({float(r)!r}D, {sampled_block_count(len(store.blocks), r)})"
        for r in set(ratios)
    ]
    return (
        block_sampling_order(store.block_table(), seeds)
        .selectExpr(
            "*", f"inline(array({', '.join(sample_sizes)})) AS (ratio, n_blocks)"
        )
        .filter("draw_no <= n_blocks")
        .select("ratio", "seed", "block")
    )


def _block_degree_histograms(store: BlockStore) -> DataFrame:
    return degree.degree_distribution(select_vertices(store.read_blocks()), "block")


def _compare_with_full_graph(
    samples: DataFrame, group_col: str, full_graph: DataFrame
) -> DataFrame:
    """Return each sample's size, mean degree and Kolmogorov-Smirnov distance from the full graph.

    A sample's CDF is flat between its own degrees while the full graph's keeps rising, so the
    maximum gap is at or just below one of the sample's degrees. Only those need to be checked.
    """
    gap_expr = "greatest(abs(up_to - whole_up_to), abs(below - whole_below))"
    full_cdf = _with_cumulative_fractions(full_graph).selectExpr(
        "degree", "up_to AS whole_up_to", "below AS whole_below"
    )
    return (
        _with_cumulative_fractions(samples, group_col)
        .join(full_cdf, "degree")
        .groupBy(group_col)
        .agg(
            degree.sample_size().alias("n_vertices"),
            degree.average_degree().alias("avg_degree"),
            expr(f"max({gap_expr}) AS cdf_gap"),
        )
    )


def _with_cumulative_fractions(histograms: DataFrame, *group_cols: str) -> DataFrame:
    """Merge histograms and add the inclusive (``up_to``) and exclusive (``below``) degree CDFs."""
    running_window = global_cumulative_window("degree").partitionBy(*group_cols)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    up_to = F.sum("n_vertices").over(running_window)
    total = F.sum("n_vertices").over(full_window)
    merged = histograms.groupBy(*group_cols, "degree").agg(
        expr("sum(n_vertices) AS n_vertices")
    )
    below = up_to - col("n_vertices")
    return merged.withColumns({"up_to": up_to / total, "below": below / total})


def block_representativeness(store: BlockStore) -> DataFrame:
    """Return ``block, n_vertices, avg_degree, cdf_gap``, comparing each block with the full graph."""
    histograms = materialize(_block_degree_histograms(store))
    gaps = _compare_with_full_graph(histograms, "block", histograms)
    return store.block_table().join(gaps, "block", "left").fillna(0, ["n_vertices"])


def degree_error_by_ratio(
    store: BlockStore, ratios: Sequence[float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the sampled mean degree and the maximum degree CDF error at each ratio."""
    histograms = save(_block_degree_histograms(store), mean=degree.average_degree())
    sampled = histograms.rows.join(_sample_trial_blocks(store, ratios, [seed]), "block")
    gaps = _compare_with_full_graph(sampled, "ratio", histograms.rows)
    return (
        _build_ratio_table(store, ratios)
        .join(gaps, "ratio", "left")
        .select(
            "ratio",
            "n_blocks",
            expr("coalesce(n_vertices, 0) AS n_sampled"),
            "avg_degree",
            lit(histograms.measured["mean"]).cast("double").alias("true_avg_degree"),
            "cdf_gap",
        )
    )


def clustering_error_trials(
    store: BlockStore, ratios: Sequence[float], seeds: Sequence[int]
) -> DataFrame:
    """Return the mean and relative RMSE of the average clustering estimate across seeds, by ratio."""
    per_block = save(
        local_clustering(count_core_triangles(Neighborhood.whole(store.read_blocks())))
        .groupBy("block")
        .agg(expr("sum(coefficient) AS summed"), expr("count(1) AS n_vertices")),
        truth=expr("sum(summed) / sum(n_vertices)"),
    )
    true_value = lit(per_block.measured["truth"]).cast("double")
    errors = (
        _sample_trial_blocks(store, ratios, seeds)
        .join(per_block.rows, "block")
        .groupBy("ratio", "seed")
        .agg(expr("sum(summed) / sum(n_vertices) AS estimate"))
        .groupBy("ratio")
        .agg(
            expr("avg(estimate) AS mean_estimate"),
            sqrt(avg((col("estimate") - true_value) ** 2)).alias("rmse"),
        )
    )
    return (
        _build_ratio_table(store, ratios)
        .join(errors, "ratio", "left")
        .select(
            "ratio",
            true_value.alias("true_value"),
            "mean_estimate",
            try_divide("rmse", true_value).alias("relative_rmse"),
        )
    )


def joint_degree_error_by_ratio(
    store: BlockStore, ratios: Sequence[float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the total variation distance between estimated and exact joint degree distributions."""
    table = save(
        store.read_blocks().select("id", "block", "degree", "start", "neighbors"),
        n_entries=expr("sum(size(neighbors))"),
    )
    adjacency = table.rows
    vertices = select_vertices(table.rows)
    arc_weights = aggregate_arc_weights(
        adjacency_to_arcs(adjacency, "degree", "1L AS weight")
    )
    exact = (
        edge_degree_pairs(arc_weights, vertices)
        .groupBy("x", "y")
        .agg((F.sum("weight") / lit(table.measured["n_entries"])).alias("exact"))
    )
    sampled_edges = sample_edges(adjacency, seed).join(
        _sample_trial_blocks(store, ratios, [seed]), "block"
    )
    cells = materialize(
        edge_degree_pairs(aggregate_arc_weights(sampled_edges, "ratio"), vertices)
        .groupBy("ratio", "x", "y")
        .agg(expr("sum(weight) AS weight"), expr("sum(n_arcs) AS n_draws"))
    )
    total_weights = cells.groupBy("ratio").agg(expr("sum(weight) AS all_weight"))
    # Both distributions sum to 1, so half their L1 distance is the sum of the positive differences.
    distances = (
        cells.join(broadcast(total_weights), "ratio")
        .join(exact, ["x", "y"])
        .groupBy("ratio")
        .agg(
            expr("sum(n_draws) AS n_draws"),
            expr("sum(greatest(weight / all_weight - exact, 0)) AS total_variation"),
        )
    )
    all_ratios = _build_ratio_table(store, ratios).select("ratio")
    return all_ratios.join(distances, "ratio", "left").fillna(0, ["n_draws"])


def path_estimate_bias(
    core: DataFrame, adjacency: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Count each block's unordered pairs by ``true_hops`` and by the estimator's ``seen_hops``.

    Pairs that the estimator misses get ``UNSEEN_HOPS``. Both searches use the same source batches,
    so their bitsets can be compared directly without enumerating pairs.
    """
    source_batches = core_source_batches(core)
    bitsets = BitSets.like(source_batches, "members")

    def search_full_graph() -> Distances:
        graph = Graph.simple(adjacency_to_arcs(adjacency), "id", "neighbor")
        landmarks = choose_landmarks(graph.degrees, graph.max_degree)
        arcs = graph.arcs
        hubs = graph.hubs
        targets = source_batches.select("block", "id")
        last_hop_arcs = arcs_to_targets(arcs, targets, hubs)
        distances = Distances.search(
            arcs, source_batches, hubs, landmarks, max_hops, ["block"], last_hop_arcs
        )
        distances = distances.to(targets)
        return replace(distances, avoiding=materialize(distances.avoiding))

    def search_blocks() -> Distances:
        neighborhood = Neighborhood.around(core, adjacency)
        # A very large hub connects nearly all pairs, and only the join-based search groups them into zones.
        distances = bounded_distances(
            neighborhood, source_batches, max_hops, by_joins=bool(neighborhood.hubs)
        )
        if isinstance(distances, BlockSearch):
            return Distances(
                source_batches,
                materialize(distances.levels()),
                None,
                max_hops,
                ["block"],
            )
        return distances

    searches = run_concurrently(core.sparkSession, search_full_graph, search_blocks)
    true_levels, seen_levels = (
        levels.filter("hops > 0").withColumn("target", struct("zone", "id"))
        for levels in weighted_levels(*searches)
    )
    n_total = f"weight * {bitsets.size('members')}"
    n_seen = f"weight * {bitsets.size('members', 'sighted')}"
    all_pairs = true_levels.selectExpr(
        "hops AS true_hops", f"{UNSEEN_HOPS} AS seen_hops", f"{n_total} AS n"
    )
    # Count every pair as unseen first, then move those the estimator found to their estimated distance.
    join_keys = ["block", "team", "target", "weight"]
    adjustments = (
        true_levels.join(
            seen_levels.selectExpr(*join_keys, "hops AS seen_at", "members AS sighted"),
            join_keys,
        )
        .selectExpr("hops AS true_hops", "seen_at", f"{n_seen} AS moved")
        .selectExpr(
            "true_hops",
            f"stack(2, seen_at, moved, {UNSEEN_HOPS}, -moved) AS (seen_hops, n)",
        )
    )
    return (
        all_pairs.unionByName(adjustments)
        .groupBy("true_hops", "seen_hops")
        .agg(expr("sum(n) div 2 AS n_pairs"))
        .filter("n_pairs > 0")
    )
