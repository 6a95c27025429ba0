"""Shortest-path lengths estimated from random blocks.

Each block is searched within its own subgraph, made up of its incident edges and the edges within
its boundary. Distances of up to three hops are exact, since every interior vertex of such a path is
adjacent to an endpoint. A longer path may leave the subgraph, so its distance may be overestimated
or the pair missed entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from graphgauge.functions.hashing import DEFAULT_SEED, is_sampled
from graphgauge.operators.adjacency import select_vertices
from graphgauge.operators.block_search import BlockSearch
from graphgauge.operators.graph import to_symmetric_arcs
from graphgauge.operators.neighborhood import Neighborhood, block_subgraph
from graphgauge.operators.pair_counts import Distances, choose_landmarks
from graphgauge.operators.traversal import SOURCE_BATCH_SIZE, batch_sources
from graphgauge.plans.scratch import materialize
from graphgauge.plans.sizing import small_tasks
from graphgauge.plans.tallies import sum_by_key

MAX_HOPS = 5


def core_source_batches(
    core: DataFrame, source_share: float = 1.0, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Batch the core vertices, or a random fraction of them, as BFS sources ordered by block."""
    if source_share <= 0:
        raise ValueError(f"a share of {source_share} leaves no source to search from")
    sources = select_vertices(core).select("block", "id")
    if source_share < 1:
        sources = sources.filter(is_sampled(source_share, "source", seed, "id"))
    return batch_sources(sources, SOURCE_BATCH_SIZE, ["block", "id"])


def bounded_distances(
    neighborhood: Neighborhood,
    source_batches: DataFrame,
    max_hops: int = MAX_HOPS,
    prune: bool = True,
    by_joins: bool = False,
) -> BlockSearch | Distances:
    """Compute distances from each source to the vertices of its block, for all blocks at once.

    ``by_joins`` forces the join-based search, which is always used when the subgraphs are too large
    for a task. The result is the same either way.
    """
    with small_tasks(source_batches.sparkSession, neighborhood.n_entries):
        edges = block_subgraph(neighborhood, prune)
        # The edges are replicated to several tasks and compress better when sorted.
        edges = materialize(edges.sortWithinPartitions("block", "low_id", "high_id"))
    core = select_vertices(neighborhood.core).select("block", "id")
    if not by_joins and (
        block_search := BlockSearch.plan(edges, core, source_batches, max_hops)
    ):
        return block_search
    arcs = to_symmetric_arcs(edges, "block")
    hubs = neighborhood.hubs
    arcs_to_core = hubs.join(
        to_symmetric_arcs(edges.filter("touches_core"), "block"),
        core.toDF("block", "neighbor"),
        "neighbor",
        "left_semi",
        also=["block"],
    )
    degrees = (
        arcs.groupBy("block", "id")
        .count()
        .groupBy("id")
        .agg(expr("max(count) AS degree"))
    )
    landmarks = choose_landmarks(degrees, None if hubs else neighborhood.max_degree)
    return Distances.search(
        arcs, source_batches, hubs, landmarks, max_hops, ["block"], [arcs_to_core]
    ).to(core)


def block_distances(distances: BlockSearch | Distances) -> DataFrame:
    """Return ``low_id, high_id, block, hops`` for every pair reached by the search."""
    pairs = distances.pairs().filter("source < id")
    return pairs.selectExpr("source AS low_id", "id AS high_id", "block", "hops")


def path_length_counts(
    neighborhood: Neighborhood,
    source_batches: DataFrame,
    max_hops: int = MAX_HOPS,
    prune: bool = True,
) -> DataFrame:
    """Count each block's ordered vertex pairs by distance, as ``block, hops, n_pairs``."""
    return bounded_distances(
        neighborhood, source_batches, max_hops, prune
    ).count_pairs()


def block_path_fractions(
    counts: DataFrame, source_batches: DataFrame, core: DataFrame
) -> DataFrame:
    """Add ``fraction``: ``n_pairs`` over all the block's source-target pairs, reachable or not."""
    block_sizes = sum_by_key(
        ["block"],
        source_batches.selectExpr("block", "1 AS n_sources"),
        select_vertices(core).selectExpr("block", "1 AS n_vertices"),
    )
    fraction_expr = "n_pairs / (double(n_sources) * (n_vertices - 1)) AS fraction"
    return counts.join(block_sizes, "block").selectExpr(*counts.columns, fraction_expr)


def path_length_distribution(fractions: DataFrame, n_blocks: int) -> DataFrame:
    """Average the fractions over all sampled blocks, including those with no pair at a distance."""
    return fractions.groupBy("hops").agg(
        (F.sum("fraction") / n_blocks).alias("fraction")
    )


def measure_blocks(
    neighborhood: Neighborhood,
    source_batches: DataFrame,
    max_hops: int = MAX_HOPS,
    prune: bool = True,
) -> DataFrame:
    """Return ``block, hops, n_pairs, fraction`` for every block of the core."""
    counts = path_length_counts(neighborhood, source_batches, max_hops, prune)
    return block_path_fractions(counts, source_batches, neighborhood.core)
