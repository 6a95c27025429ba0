"""Multi-source breadth-first search (BFS).

Sources are grouped into batches, with one bit per source (Then et al., "The More the Merrier",
2014). In a row ``team, id, members, hops``, ``team`` is the batch id and ``members`` is the bitset
of its sources that first reach ``id`` after ``hops`` hops. Sources that reach a vertex on the same
hop share a row, and rows are merged before every shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from graphgauge.functions.bitsets import BitSets
from graphgauge.plans.broadcast import can_broadcast
from graphgauge.plans.scratch import materialize, scan_tables, save
from graphgauge.plans.sizing import small_tasks, required_task_count
from graphgauge.plans.skew import HotKeys, shuffle_partitions

# Suited to searches that overlap heavily, as they do in small-world graphs.
SOURCE_BATCH_SIZE = 256


def batch_sources(
    sources: DataFrame, batch_size: int, order_cols: Sequence[str] = ("id",)
) -> DataFrame:
    """Assign each distinct source a batch id (``team``) and a single bit in ``members``.

    Sources that sort together by ``order_cols`` share a batch. Larger batches produce fewer but
    wider rows, which helps when their searches overlap. The result is materialized to keep the
    assignment stable.
    """
    bitsets = BitSets.holding(batch_size)
    numbered = sources.orderBy(*order_cols).withColumn(
        "_serial", monotonically_increasing_id()
    )
    return materialize(
        numbered.selectExpr(
            *sources.columns,
            f"_serial div {bitsets.capacity} AS team",
            f"{bitsets.single(f'_serial % {bitsets.capacity}')} AS members",
        )
    )


class _CachedArcs:
    """Arcs cached for the join on each hop, repartitioned only for a much larger frontier."""

    def __init__(self, arcs: DataFrame, hubs: HotKeys, graph_keys: Sequence[str]):
        self._arcs, self._hubs = arcs, hubs
        self._vertex = [*(name for name in graph_keys if name in arcs.columns), "id"]
        self._partitioned: DataFrame | None = None
        self._width = 0

    def leaving(self, frontier: DataFrame, n_values: int) -> DataFrame:
        spark, hubs = frontier.sparkSession, self._hubs
        if can_broadcast(spark, n_values):
            return self._arcs.join(broadcast(frontier), self._vertex)
        arcs, join_keys = self._arcs, self._vertex
        if hubs:
            (arcs, frontier), join_keys = hubs.salt(arcs, frontier, "id", "_salt"), [
                *join_keys,
                "_salt",
            ]
        n_partitions = max(
            shuffle_partitions(spark), required_task_count(spark, n_values)
        )
        if n_partitions > 2 * self._width:
            self.close()
            repartitioned, self._width = (
                arcs.repartition(n_partitions, *join_keys),
                n_partitions,
            )
            self._partitioned = repartitioned.sortWithinPartitions(*join_keys).persist()
        return self._partitioned.join(frontier.hint("merge"), join_keys)

    def close(self) -> None:
        if self._partitioned is not None:
            self._partitioned.unpersist()


def cached_arcs(
    arcs: DataFrame, hubs: HotKeys, graph_keys: Sequence[str] = ()
) -> closing[_CachedArcs]:
    """Return a context manager that caches arcs for repeated joins on ``id``."""
    return closing(_CachedArcs(arcs, hubs, graph_keys))


def breadth_first_search(
    arcs: DataFrame,
    sources: DataFrame,
    hubs: HotKeys,
    max_hops: int | None = None,
    graph_keys: Sequence[str] = (),
    final_hop_arcs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return all BFS levels, starting from ``sources(team, id, members)`` as level 0.

    ``arcs`` must contain both directions of every edge. Any revisited vertex is then in one of the
    last two levels, so older levels are written once and not read again during the search.

    The ``graph_keys`` columns identify separate graphs that are searched together. If ``arcs``
    lacks these columns, it is shared by all graphs. ``final_hop_arcs`` replaces ``arcs`` on the
    last hops up to ``max_hops``, one table per hop, for callers that need only some targets.
    """
    keys = [*graph_keys, "team", "id"]
    bitsets = BitSets.like(sources, "members")
    # Track hops in a column rather than a literal, so every hop reuses the same generated code.
    agg_exprs = [
        expr(f"{bitsets.union_agg('members', barred='seen')} AS members"),
        expr("max(hops) AS hops"),
    ]
    levels = [save(sources.selectExpr(*keys, "members", "0 AS hops"))]
    with cached_arcs(arcs, hubs, graph_keys) as arc_cache:
        for hops in count(1) if max_hops is None else range(1, max_hops + 1):
            frontier = levels[-1]
            if frontier.n_rows == 0:
                break
            n_values = frontier.n_rows * (len(keys) + bitsets.n_words)
            if final_hop_arcs and hops > max_hops - len(final_hop_arcs):
                hop_arcs = final_hop_arcs[hops - max_hops - 1]
                frontier_arcs = hubs.join(
                    hop_arcs, frontier.rows, "id", also=graph_keys, n_few=n_values
                )
            else:
                frontier_arcs = arc_cache.leaving(frontier.rows, n_values)
            candidates = frontier_arcs.selectExpr(
                *graph_keys,
                "team",
                "neighbor AS id",
                "members",
                "hops + 1 AS hops",
                "false AS seen",
            )
            visited = scan_tables(levels[-2:]).selectExpr("*", "true AS seen")
            next_level = candidates.union(visited).groupBy(*keys).agg(*agg_exprs)
            with small_tasks(arcs.sparkSession, n_values):
                levels.append(save(next_level.filter(f"{bitsets.size('members')} > 0")))
    return scan_tables(levels)


def arcs_to_targets(
    arcs: DataFrame, targets: DataFrame, hubs: HotKeys
) -> list[DataFrame]:
    """Build the ``final_hop_arcs`` for the last two hops of a search toward ``targets``.

    Columns of ``targets`` other than ``id`` identify separate graphs.
    """

    def get_inbound_arcs(vertices: DataFrame) -> DataFrame:
        return hubs.join(arcs, vertices.withColumnRenamed("id", "neighbor"), "neighbor")

    last_hop = materialize(get_inbound_arcs(targets))
    return [
        materialize(
            get_inbound_arcs(last_hop.select(targets.columns).union(targets).distinct())
        ),
        last_hop,
    ]


def distances_from(
    arcs: DataFrame,
    roots: DataFrame,
    hubs: HotKeys,
    max_hops: int | None = None,
    graph_keys: Sequence[str] = (),
) -> DataFrame:
    """Return each reachable vertex's distance to the nearest root, as ``id, hops``."""
    sources = roots.selectExpr(
        *graph_keys, "0L AS team", "id", f"{BitSets().single('0')} AS members"
    )
    levels = breadth_first_search(arcs, sources, hubs, max_hops, graph_keys)
    return levels.select(*graph_keys, "id", "hops")


def k_hop_neighborhoods(
    arcs: DataFrame, centres: DataFrame, hubs: HotKeys, radius: int
) -> DataFrame:
    """Return ``centre, id, hops`` for all vertices within ``radius`` hops of each distinct centre."""
    sources = centres.selectExpr(
        "id AS team", "id", f"{BitSets().single('0')} AS members"
    )
    return breadth_first_search(arcs, sources, hubs, radius).selectExpr(
        "team AS centre", "id", "hops"
    )


def count_pairs(levels: DataFrame, *group_cols: str) -> DataFrame:
    """Count source-vertex pairs by distance as ``hops, n_pairs``, excluding self-pairs."""
    n_pairs_expr = f"sum({BitSets.like(levels, 'members').size('members')}) AS n_pairs"
    return (
        levels.filter("hops > 0").groupBy(*group_cols, "hops").agg(expr(n_pairs_expr))
    )


def explode_sources(levels: DataFrame, source_batches: DataFrame) -> DataFrame:
    """Explode each ``members`` bitset into one row per source, with its id as ``source``."""

    def explode_words(df: DataFrame) -> DataFrame:
        words = df.selectExpr("*", "posexplode(array(members.*)) AS (word_no, word)")
        return words.filter("word <> 0").drop("members")

    source_lookup = (
        explode_words(source_batches)
        .groupBy("team", "word_no")
        .agg(expr("collect_list(struct(id AS source, word AS bit)) AS roster"))
    )
    passthrough_cols = [
        name for name in levels.columns if name not in ("team", "members")
    ]
    return (
        explode_words(levels)
        .join(source_lookup, ["team", "word_no"])
        .selectExpr(*passthrough_cols, "word", "inline(roster)")
        .filter("(word & bit) <> 0")
        .select(*passthrough_cols, "source")
    )
