"""Random assignment of vertices to blocks, and sampling of blocks and edges.

Each vertex is stored in its block with its complete adjacency list. A block is therefore a uniform
vertex sample with exact degrees, and one shuffle at build time makes every later sample cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number, try_divide

from graphgauge.functions.hashing import (
    DEFAULT_SEED,
    local_seeded_digest,
    seeded_digest,
    seeded_hash,
)
from graphgauge.operators.adjacency import split_into_segments, select_vertices
from graphgauge.plans.ranking import global_rank, running_total
from graphgauge.plans.skew import HotKeys


def assign_blocks(
    vertices: DataFrame,
    n_blocks: int,
    seed: int = DEFAULT_SEED,
    chunk_col: str = "chunk",
) -> DataFrame:
    """Add a random ``block`` to each vertex, stratified by chunk.

    A chunk of ``n`` vertices is randomly ordered and split into slices of ``n / n_blocks``, rounded
    half up and at least 1. The last block takes the remainder, so blocks are equal in size only if
    the chunk size is a multiple of ``n_blocks``.
    """
    if n_blocks < 1:
        raise ValueError(f"a store needs at least one block, not {n_blocks}")
    hashed = vertices.withColumn("_draw", seeded_digest("assign", seed, "id"))
    ranked = running_total(
        hashed, chunk_col, ["_draw", "id"], lit(1), HotKeys.of(vertices, chunk_col)
    )
    slice_size = f"greatest(1, (2 * total + {n_blocks}) div {2 * n_blocks})"
    block_expr = f"int(least(before div {slice_size}, {n_blocks - 1})) AS block"
    return ranked.selectExpr(*vertices.columns, block_expr)


def assign_lists_to_blocks(
    adjacency: DataFrame,
    n_blocks: int,
    seed: int = DEFAULT_SEED,
    chunk_col: str = "chunk",
) -> DataFrame:
    """Apply ``assign_blocks`` to adjacency lists, returning segments partitioned by block."""
    assignments = assign_blocks(
        select_vertices(adjacency).select("id", chunk_col), n_blocks, seed, chunk_col
    )
    return repartition_by_block(
        split_into_segments(adjacency).join(assignments.select("id", "block"), "id")
    )


def assign_blocks_round_robin(
    adjacency: DataFrame, n_blocks: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign lists round-robin in random order, so block sizes differ by at most one vertex."""
    if n_blocks < 1:
        raise ValueError(f"a store needs at least one block, not {n_blocks}")
    hashed = select_vertices(adjacency).select(
        "id", seeded_digest("redeal", seed, "id").alias("draw")
    )
    assignments = global_rank(hashed, ["draw", "id"], "turn").selectExpr(
        "id", f"int(turn % {int(n_blocks)}) AS block"
    )
    return repartition_by_block(split_into_segments(adjacency).join(assignments, "id"))


def repartition_by_block(df: DataFrame) -> DataFrame:
    """Rebalance rows by block for writing. Large blocks are split across several tasks."""
    return df.hint("rebalance", "block")


def block_catalog(blocks: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return size statistics for each of the ``blocks``, including empty ones."""
    block_stats = (
        select_vertices(adjacency)
        .groupBy("block")
        .agg(
            expr("count(1) AS n_vertices"),
            expr("sum(degree) AS n_entries"),
            expr("max(degree) AS max_degree"),
            expr("min(id) AS min_id"),
            expr("max(id) AS max_id"),
        )
    )
    return blocks.join(block_stats, "block", "left").fillna(
        0, ["n_vertices", "n_entries"]
    )


def sampled_block_count(n_blocks: int, ratio: float) -> int:
    """Truncate the floating-point product ``n_blocks * ratio``, so 100 blocks at 0.29 give 28."""
    return max(0, int(n_blocks * min(ratio, 1.0)))


def choose_random_blocks(
    blocks: Sequence[int], ratio: float, seed: int = DEFAULT_SEED
) -> list[int]:
    """Sample blocks uniformly without replacement. A ratio above 1 selects all of them.

    For a given seed, the sample at a smaller ratio is a subset of the sample at a larger one.
    """
    shuffled_blocks = sorted(
        blocks, key=lambda block: local_seeded_digest("block", seed, block)
    )
    return shuffled_blocks[: sampled_block_count(len(blocks), ratio)]


def sample_blocks(
    blocks: Sequence[int], ratio: float, seed: int = DEFAULT_SEED
) -> list[int]:
    """Call ``choose_random_blocks`` and raise if it selects none, as an estimate needs a block."""
    sampled_blocks = choose_random_blocks(blocks, ratio, seed)
    if not sampled_blocks:
        raise ValueError(f"a ratio of {ratio} samples none of the {len(blocks)} blocks")
    return sampled_blocks


def block_sampling_order(blocks: DataFrame, seeds: Sequence[int]) -> DataFrame:
    """Return ``seed, block, draw_no``: the 1-based order in which ``sample_blocks`` picks blocks."""
    window = Window.partitionBy("seed").orderBy(
        seeded_digest("block", col("seed"), "block")
    )
    seed_expr = (
        f"explode(array({', '.join(f'{int(seed)}L' for seed in seeds)})) AS seed"
    )
    return blocks.selectExpr("*", seed_expr).withColumn(
        "draw_no", row_number().over(window)
    )


def sample_edges(
    core: DataFrame, seed: int = DEFAULT_SEED, coverage: float = 1.0
) -> DataFrame:
    """Sample one ``neighbor`` uniformly from the adjacency list of each sampled vertex.

    ``coverage`` is the fraction of all vertices that were sampled. Each row's ``probability`` is
    ``coverage / degree`` and its ``weight`` is the inverse, so summed weights estimate counts of
    edge endpoints.
    """
    segment_offset = seeded_hash("edge", seed, "id") % expr(
        "greatest(degree, 1)"
    ) - col("start")
    return (
        core.withColumn("_step", segment_offset)
        .filter("degree > 0 AND _step >= 0 AND _step < size(neighbors)")
        .select(
            *(name for name in ("id", "block", "degree") if name in core.columns),
            expr("get(neighbors, try_cast(_step AS int)) AS neighbor"),
            try_divide(lit(coverage), "degree").alias("probability"),
            try_divide("degree", lit(coverage)).alias("weight"),
        )
    )
