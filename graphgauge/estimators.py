"""Graph estimators. Each samples a fraction of a store's blocks and returns an ``Estimate``.

Only the degree estimator works from the sampled blocks alone. The others also look up the adjacency
lists of the sample's neighbours, and use the optional vertex ``index`` to skip irrelevant blocks.
The clustering and path length estimators can reuse a ``neighborhood`` loaded for the same sample.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from graphgauge.functions.hashing import DEFAULT_SEED
from graphgauge.operators import clustering, degree, joint_degree, paths
from graphgauge.operators.adjacency import select_vertices
from graphgauge.operators.neighborhood import (
    Neighborhood,
    boundary_vertices,
    locate_blocks,
)
from graphgauge.operators.sampling import sample_edges
from graphgauge.plans.broadcast import prefilter_by_ids
from graphgauge.plans.concurrency import run_concurrently
from graphgauge.plans.scratch import materialize, save
from graphgauge.plans.sizing import small_tasks
from graphgauge.sources.reports import Estimate
from graphgauge.sources.store import BlockStore


def estimate_degree(
    store: BlockStore,
    ratio: float,
    seed: int = DEFAULT_SEED,
    n_vertices: int | None = None,
) -> Estimate:
    """Estimate the degree histogram, mean degree, density and power-law exponent.

    Density requires the graph's vertex count. If it is not given, a text store needs a full scan.
    """
    core = store.sample_vertices(ratio, seed)
    histogram = save(
        degree.degree_distribution(select_vertices(core)),
        n_sampled=degree.sample_size(),
        avg_degree=degree.average_degree(),
        density=degree.graph_density(
            store.count_vertices() if n_vertices is None else n_vertices
        ),
        power_law_exponent=degree.power_law_exponent(),
    )
    return Estimate(histogram.rows, histogram.measured)


def estimate_clustering(
    store: BlockStore,
    ratio: float,
    seed: int = DEFAULT_SEED,
    index: DataFrame | None = None,
    neighborhood: Neighborhood | None = None,
) -> Estimate:
    """Estimate the histogram of clustering coefficients, and average and global clustering."""
    neighborhood = neighborhood or sample_neighborhood(store, ratio, seed, index)
    with small_tasks(store.spark, neighborhood.n_entries):
        histogram = save(
            clustering.clustering_distribution(
                clustering.count_core_triangles(neighborhood)
            ),
            n_sampled=degree.sample_size(),
            avg_clustering=clustering.average_clustering(),
            global_clustering=clustering.global_clustering(),
        )
    return Estimate(
        histogram.rows.select("coefficient", "n_vertices"),
        {**histogram.measured, "n_unlisted": neighborhood.n_unlisted},
        neighborhood.unlisted,
    )


def estimate_joint_degree(
    store: BlockStore,
    ratio: float,
    seed: int = DEFAULT_SEED,
    index: DataFrame | None = None,
) -> Estimate:
    """Estimate the joint degrees and assortativity from one random edge per sampled vertex.

    The graph's vertex count is not needed because it would scale all weights equally.
    """
    core = store.sample_vertices(ratio, seed)
    sampled_arcs = save(joint_degree.aggregate_arc_weights(sample_edges(core, seed)))
    lists = read_lists_for_ids(
        store, sampled_arcs.rows.selectExpr("neighbor AS id"), index
    )
    neighbor_degrees = prefilter_by_ids(
        select_vertices(lists), sampled_arcs, "neighbor"
    )
    pairs = materialize(
        joint_degree.edge_degree_pairs(sampled_arcs.rows, neighbor_degrees)
    )
    (n_sampled, mean_degree), unlisted, joint_dist = run_concurrently(
        store.spark,
        lambda: select_vertices(core).agg(count("*"), avg("degree")).first(),
        lambda: save(pairs.filter("unlisted").selectExpr("neighbor AS id").distinct()),
        lambda: joint_degree.joint_degree_distribution(
            joint_degree.joint_degree_weights(pairs)
        ),
    )
    correlations = (
        joint_degree.degree_assortativity(joint_dist, mean_degree)
        .drop("weight")
        .first()
    )
    return Estimate(
        joint_dist.select("x", "y", "probability"),
        {
            "n_sampled": n_sampled,
            **correlations.asDict(),
            "n_unlisted": unlisted.n_rows,
        },
        unlisted.rows,
    )


def estimate_path_lengths(
    store: BlockStore,
    ratio: float,
    seed: int = DEFAULT_SEED,
    index: DataFrame | None = None,
    max_hops: int = paths.MAX_HOPS,
    prune: bool = True,
    source_share: float = 1.0,
    neighborhood: Neighborhood | None = None,
) -> Estimate:
    """Estimate the fraction of vertex pairs at each distance (biased beyond three hops).

    Unreachable pairs and pairs beyond ``max_hops`` stay in the denominator, so the fractions can
    sum to less than 1. The cost is quadratic in the block size. Searching from only a fraction
    ``source_share`` of the sampled vertices reduces it proportionally and estimates the same
    distribution.
    """
    n_blocks = len(store.sample_blocks(ratio, seed))
    neighborhood = neighborhood or sample_neighborhood(store, ratio, seed, index)
    source_batches = paths.core_source_batches(neighborhood.core, source_share, seed)
    fractions = paths.measure_blocks(neighborhood, source_batches, max_hops, prune)
    return Estimate(
        materialize(paths.path_length_distribution(fractions, n_blocks)),
        {"n_blocks": n_blocks, "n_unlisted": neighborhood.n_unlisted},
        neighborhood.unlisted,
    )


ESTIMATORS = {
    "degree": estimate_degree,
    "clustering": estimate_clustering,
    "joint_degree": estimate_joint_degree,
    "path_lengths": estimate_path_lengths,
}


def estimate_all(
    store: BlockStore, ratio: float, seed: int = DEFAULT_SEED
) -> dict[str, Estimate]:
    """Run all estimators concurrently on the same sampled blocks."""

    def run_estimators(*names: str, **kwargs: Neighborhood) -> dict[str, Estimate]:
        tasks = [
            partial(ESTIMATORS[name], store, ratio, seed, **kwargs) for name in names
        ]
        return dict(zip(names, run_concurrently(store.spark, *tasks), strict=True))

    def run_neighborhood_estimators() -> dict[str, Estimate]:
        neighborhood = sample_neighborhood(store, ratio, seed)
        return run_estimators("clustering", "path_lengths", neighborhood=neighborhood)

    degree_estimates, neighborhood_estimates = run_concurrently(
        store.spark,
        partial(run_estimators, "degree", "joint_degree"),
        run_neighborhood_estimators,
    )
    return {
        name: (degree_estimates | neighborhood_estimates)[name] for name in ESTIMATORS
    }


def sample_neighborhood(
    store: BlockStore,
    ratio: float,
    seed: int = DEFAULT_SEED,
    index: DataFrame | None = None,
) -> Neighborhood:
    """Load the adjacency lists of the sampled vertices and all their neighbours."""
    core = store.sample_vertices(ratio, seed)
    return Neighborhood.around(
        core, read_lists_for_ids(store, boundary_vertices(core), index)
    )


def read_lists_for_ids(
    store: BlockStore, ids_df: DataFrame, index: DataFrame | None
) -> DataFrame:
    """Read a superset of the stored adjacency lists for the vertices in ``ids_df``.

    The index is only used to prune blocks. If a requested id is missing from the blocks it points
    to, the index may be stale, so this falls back to reading the whole store.
    """
    if index is not None:
        indexed_blocks = {row.block for row in locate_blocks(ids_df, index).collect()}
        blocks_to_read = sorted(indexed_blocks.intersection(store.blocks))
        if 0 < len(blocks_to_read) < len(store.blocks):
            lists = store.read_blocks(blocks_to_read)
            if ids_df.join(select_vertices(lists), "id", "left_anti").isEmpty():
                return lists
    return store.read_blocks()
