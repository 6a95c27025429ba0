"""Standard errors estimated from the sample alone.

A block sample is a cluster sample, and each measure here is a ratio of two sums over its blocks.
The standard error follows from the between-block variance (Cochran, 1977, chapter 9).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, first, lit, try_divide

from graphgauge.functions.hashing import DEFAULT_SEED
from graphgauge.operators.adjacency import select_vertices
from graphgauge.operators.clustering import local_clustering, count_core_triangles
from graphgauge.operators.neighborhood import Neighborhood
from graphgauge.operators.sampling import block_sampling_order
from graphgauge.plans.ranking import global_cumulative_window
from graphgauge.plans.scratch import materialize
from graphgauge.plans.tallies import sum_by_key
from graphgauge.sources.literals import literal_table
from graphgauge.sources.store import BlockStore

# Per-block numerator and denominator of each measure. ``share`` is the fraction of the graph that
# a block represents, even if the block is empty.
_RATIOS = {
    "n_vertices": ("n", "share"),
    "n_edges": ("degree / 2", "share"),
    "n_triangles": ("n_closed / 6", "share"),
    "avg_degree": ("degree", "n"),
    "avg_clustering": ("coefficient", "n"),
    "global_clustering": ("n_closed", "n_pairs"),
}


def _standard_error(
    squared_residuals: str, denominator: str, k: str, n_blocks: int
) -> str:
    """Build SQL for a ratio's standard error over ``k`` of ``n_blocks`` blocks (null if k is 1)."""
    variance = (
        f"(1 - {k} / {n_blocks}) * try_divide({k}, {k} - 1) * {squared_residuals}"
    )
    return f"try_divide(sqrt({variance}), {denominator}) AS std_error"


def estimates_with_errors(
    store: BlockStore, ratio: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``measure, estimate, std_error`` for the graph's size, mean degree and clustering."""
    sampled_blocks = store.sample_blocks(ratio, seed)
    n_blocks = len(store.blocks)
    neighborhood = Neighborhood.around(
        store.read_blocks(sampled_blocks), store.read_blocks()
    )
    shares = [(block, 1 / n_blocks) for block in sampled_blocks]
    block_sums_df = sum_by_key(
        ["block"],
        literal_table(store.spark, shares, "block int, share double"),
        select_vertices(neighborhood.core).selectExpr("block", "degree", "1 AS n"),
        local_clustering(count_core_triangles(neighborhood)).drop("id"),
    )
    terms = ", ".join(
        f"'{name}', double({y}), double({x})" for name, (y, x) in _RATIOS.items()
    )
    measure_window = Window.partitionBy("measure")
    estimate = try_divide(
        F.sum("y").over(measure_window), F.sum("x").over(measure_window)
    )
    std_error = _standard_error(
        "sum(pow(y - estimate * x, 2))", "sum(x)", "count(1)", n_blocks
    )
    return (
        block_sums_df.selectExpr(f"stack({len(_RATIOS)}, {terms}) AS (measure, y, x)")
        .withColumn("estimate", estimate)
        .groupBy("measure", "estimate")
        .agg(expr(std_error))
    )


def progressive_degree_estimate(
    store: BlockStore, tolerance: float, min_blocks: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample blocks until the mean degree's relative standard error is at most ``tolerance``.

    Blocks are read in batches that double in size, so at most twice the required blocks are read.
    The result has one row per block count, from 2 up to the count at which sampling stopped.
    """
    block_order = store.sample_blocks(1.0, seed)
    order_df = block_sampling_order(store.block_table(), [seed])
    stats_df, n_read = None, 0
    while True:
        batch = block_order[n_read : max(2 * n_read, 2 * min_blocks, 2)]
        n_read += len(batch)
        batch_stats_df = materialize(
            select_vertices(store.read_blocks(batch))
            .groupBy("block")
            .agg(expr("count(1) AS n"), expr("sum(degree) AS s"))
        )
        stats_df = (
            batch_stats_df if stats_df is None else stats_df.unionByName(batch_stats_df)
        )
        sampled_df = order_df.filter(f"draw_no <= {n_read}").join(
            stats_df, "block", "left"
        )
        estimates_df = _ratio_estimates(
            sampled_df.fillna(0, ["n", "s"]), len(block_order)
        )
        converged = f"n_blocks >= {int(min_blocks)} AND std_error <= {float(tolerance)!r}D * avg_degree"
        n_required = estimates_df.filter(converged).agg(F.min("n_blocks")).first()[0]
        if n_required or n_read == len(block_order):
            return estimates_df.filter(f"n_blocks <= {n_required or n_read}")


def _ratio_estimates(sampled_df: DataFrame, n_blocks: int) -> DataFrame:
    """Compute the running mean degree and its standard error after each sampled block.

    Each block has ``n`` adjacency lists with ``s`` entries in total. Residuals ``r`` are centered
    on the first block's ratio, which avoids catastrophic cancellation in the sums of squares when
    the blocks are large and similar.
    """
    window = global_cumulative_window("draw_no")
    pilot_ratio = first(try_divide("s", "n"), ignorenulls=True).over(window)
    terms = {
        "n": "n",
        "s": "s",
        "r": "r",
        "rr": "r * r",
        "rn": "r * n",
        "nn": "double(n) * n",
    }
    shift = "try_divide(r, n)"
    squared_residuals = f"greatest(rr - 2 * {shift} * rn + {shift} * {shift} * nn, 0)"
    return (
        sampled_df.withColumn(
            "r", coalesce(col("s") - pilot_ratio * col("n"), lit(0.0))
        )
        .select(
            col("draw_no").alias("k"),
            *(
                expr(f"sum({term})").over(window).alias(name)
                for name, term in terms.items()
            ),
        )
        .filter("k >= 2")
        .selectExpr(
            "k AS n_blocks",
            "n AS n_sampled",
            "try_divide(s, n) AS avg_degree",
            _standard_error(squared_residuals, "n", "k", n_blocks),
        )
    )
