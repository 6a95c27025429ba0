"""Shortest-path distances within blocks whose subgraphs fit in a single task's memory.

The number of vertex pairs is quadratic in the block size, and a join-based breadth-first search
(BFS) shuffles them on every hop. This module replicates each subgraph to a few tasks instead, so
only edges are shuffled. The block's source batches (the ``team`` column) are split across those
tasks, and each task holds the search state of one batch at a time.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, struct

from graphgauge.functions.bitsets import BitSets
from graphgauge.functions.subgraph import Subgraph
from graphgauge.plans.sizing import repartition_for_size
from graphgauge.plans.tallies import sum_by_key
from graphgauge.plans.workers import ship_package
from graphgauge.sources.literals import literal_table

SUBGRAPH_ROWS_SETTING = "spark.graphgauge.subgraphRows"
DEFAULT_SUBGRAPH_ROWS = 10_000_000

_TASKS_PER_CORE = 2
_TARGETS_PER_BATCH = 2048


@dataclass(frozen=True)
class BlockSearch:
    """In-memory BFS with the same queries as ``Distances``.

    Each partition of ``dealt`` contains rows from a single block.
    """

    dealt: DataFrame
    sets: BitSets
    max_hops: int
    n_targets: int

    @classmethod
    def plan(
        cls,
        edges: DataFrame,
        targets: DataFrame,
        source_batches: DataFrame,
        max_hops: int,
    ) -> BlockSearch | None:
        """Assign blocks to tasks, or return ``None`` if any has too many edges and targets."""
        spark = edges.sparkSession
        bitsets = BitSets.like(source_batches, "members")
        subgraphs = edges.selectExpr(
            "block", "low_id AS id", "high_id AS neighbor"
        ).unionByName(targets, allowMissingColumns=True)
        block_sizes = sum_by_key(
            ["block"],
            subgraphs.selectExpr(
                "block", "1 AS n_rows", "int(neighbor IS NULL) AS n_targets"
            ),
            source_batches.selectExpr("block", "1 AS n_sources"),
        )
        blocks = block_sizes.filter("block IS NOT NULL AND n_sources > 0").collect()
        max_rows = int(
            spark.conf.get(SUBGRAPH_ROWS_SETTING, str(DEFAULT_SUBGRAPH_ROWS))
        )
        if any(row.n_rows > max_rows for row in blocks):
            return None
        tasks_per_block = (
            _TASKS_PER_CORE
            * spark.sparkContext.defaultParallelism
            / max(len(blocks), 1)
        )
        task_counts = [
            math.ceil(min(tasks_per_block, row.n_sources / bitsets.capacity))
            for row in blocks
        ]
        task_ranges = zip(
            (row.block for row in blocks),
            accumulate(task_counts, initial=0),
            task_counts,
        )
        block_tasks = literal_table(
            spark, task_ranges, "block int, first_task int, n_tasks int"
        )
        sources = source_batches.selectExpr(
            "block", "id", "team", f"{bitsets.position('members')} AS seat"
        )
        task_offsets_sql = (
            "if(team IS NULL, sequence(0, n_tasks - 1), array(int(team % n_tasks)))"
        )
        partitioned = (
            subgraphs.unionByName(sources, allowMissingColumns=True)
            .join(broadcast(block_tasks), "block")
            .selectExpr("*", f"explode({task_offsets_sql}) AS share")
            .selectExpr(
                "first_task + share AS task", "block", "id", "neighbor", "team", "seat"
            )
            .repartitionById(max(sum(task_counts), 1), "task")
        )
        return cls(partitioned, bitsets, max_hops, sum(row.n_targets for row in blocks))

    def count_pairs(self) -> DataFrame:
        """Count source-target pairs by distance as ``block, hops, n_pairs``, without self-pairs."""
        return sum_by_key(
            ["block", "hops"], self._run(_iter_hop_counts, "n_pairs").drop("id")
        )

    def count_per_target(self) -> DataFrame:
        """Count the sources at each distance from each target as ``block, id, hops, n_pairs``."""
        keys = ["block", "id", "hops"]
        hop_counts = self._run(_iter_hop_counts, "n_pairs")
        # Each task emits a key only once, so map-side aggregation would just buffer every row.
        return sum_by_key(
            keys, repartition_for_size(hop_counts, keys, self.n_targets * self.max_hops)
        )

    def pairs(self) -> DataFrame:
        """Return ``block, id, hops, source`` for each reachable pair, without self-pairs."""
        return self._run(_iter_pair_distances, "source")

    def levels(self) -> DataFrame:
        """Return the BFS levels as ``block, team, id, members, hops``, without self-pairs.

        ``members`` is the bitset of the batch's sources that first reach the target at ``hops``.
        """
        word_cols = [f"w{i}" for i in range(self.sets.n_words)]
        results = self._run(_words, "team", *word_cols)
        return results.select(
            "block", "team", "id", struct(*word_cols).alias("members"), "hops"
        )

    def _run(self, report: Callable, *value_cols: str) -> DataFrame:
        ship_package(self.dealt.sparkSession.sparkContext)
        columns = ["block", "id", "hops", *value_cols]
        search_fn = partial(
            _search_partition, report, columns, self.sets.n_words, self.max_hops
        )
        results = self.dealt.mapInArrow(
            search_fn, ", ".join(f"{name} bigint" for name in columns)
        )
        return results.selectExpr(
            "int(block) AS block", "id", "int(hops) AS hops", *value_cols
        )


def _search_partition(
    report: Callable, columns: list[str], n_words: int, max_hops: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Run a BFS for each source batch in the partition and yield the output of ``report``."""
    block, arrays = None, []
    for batch in filter(len, batches):
        block, is_edge = batch["block"][0].as_py(), batch["neighbor"].is_valid()
        edges = batch.filter(is_edge)
        vertices = batch.filter(batch["neighbor"].is_null())
        sources = vertices.filter(vertices["team"].is_valid())
        ids = (
            vertices["id"].filter(vertices["team"].is_null()),
            sources["id"],
            edges["id"],
        )
        arrays.append((sources["team"], sources["seat"], *ids, edges["neighbor"]))
    if block is None:
        return
    source_batch_ids, bit_positions, *arrays = map(pa.concat_arrays, zip(*arrays))
    graph = Subgraph(*arrays)
    source_ids = arrays[1].to_numpy()
    source_batch_ids, bit_positions = (
        source_batch_ids.to_numpy(),
        bit_positions.to_numpy(),
    )
    arrays.clear()
    pa.default_memory_pool().release_unused()

    def iter_levels() -> Iterator[tuple]:
        for source_batch_id in np.unique(source_batch_ids):
            indices = np.flatnonzero(source_batch_ids == source_batch_id)
            source_id_by_bit = np.zeros(BitSets(n_words).capacity, np.int64)
            source_id_by_bit[bit_positions[indices]] = source_ids[indices]
            frontiers = graph.search(
                graph.sources[indices], bit_positions[indices], n_words, max_hops
            )
            for hops, targets, members in frontiers:
                copies = graph.copies[targets]
                yield source_batch_id, source_id_by_bit, hops, targets.repeat(
                    copies
                ), members.repeat(copies, axis=0)

    for values in report(graph.ids, iter_levels()):
        if len(values[0]):
            yield pa.record_batch(
                [a.copy() for a in np.broadcast_arrays(block, *values)], columns
            )


def _iter_hop_counts(ids: np.ndarray, levels: Iterator[tuple]) -> Iterator[tuple]:
    counts_by_hops = defaultdict(partial(np.zeros, len(ids), np.int64))
    for _, _, hops, targets, members in levels:
        np.add.at(
            counts_by_hops[hops],
            targets,
            sum(np.bitwise_count(members).T.astype(np.int64)),
        )
    for hops, target_counts in counts_by_hops.items():
        yield ids[target_counts > 0], hops, target_counts[target_counts > 0]


def _iter_pair_distances(ids: np.ndarray, levels: Iterator[tuple]) -> Iterator[tuple]:
    for _, source_id_by_bit, hops, targets, members in levels:
        for offset in range(0, len(targets), _TARGETS_PER_BATCH):
            packed_bits = (
                members[offset : offset + _TARGETS_PER_BATCH]
                .astype("<u8")
                .view(np.uint8)
            )
            bits = np.unpackbits(packed_bits, bitorder="little").view(bool)
            row_indices, bit_positions = np.divmod(
                np.flatnonzero(bits), len(source_id_by_bit)
            )
            yield ids[targets[offset + row_indices]], hops, source_id_by_bit[
                bit_positions
            ]


def _words(ids: np.ndarray, levels: Iterator[tuple]) -> Iterator[tuple]:
    for source_batch_id, _, hops, targets, members in levels:
        yield ids[targets], hops, source_batch_id, *members.view(np.int64).T
