"""Landmark-based distances between many vertex pairs in graphs with large hubs.

A BFS that crosses a hub visits most of the graph from every source. However, the length of a path
through a hub is the sum of both endpoints' distances to it. The hubs therefore serve as landmarks:
one BFS runs from them, and the BFS from the sources runs on the graph with them removed. Targets
with the same distance to each hub form an equivalence class called a *zone*, and paths through hubs
are computed per zone instead of per target.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, posexplode

from graphgauge.functions.bitsets import WORD_BITS, BitSets
from graphgauge.operators.traversal import (
    breadth_first_search,
    count_pairs,
    explode_sources,
)
from graphgauge.plans.concurrency import run_concurrently
from graphgauge.plans.scratch import materialize, save
from graphgauge.plans.skew import HotKeys, hot_rows
from graphgauge.plans.tallies import sum_by_key

LANDMARK_DEGREE = 1000


def min_landmark_degree(spark: SparkSession) -> int:
    return min(LANDMARK_DEGREE, hot_rows(spark))


def choose_landmarks(degrees: DataFrame, max_degree: int | None = None) -> list[int]:
    """Select up to ``WORD_BITS`` of the highest-degree hubs in ``id, degree`` as landmarks.

    Any remaining hubs are traversed like other vertices.
    """
    min_degree = min_landmark_degree(degrees.sparkSession)
    if max_degree is not None and max_degree < min_degree:
        return []
    ranked_hubs = degrees.filter(col("degree") >= min_degree).orderBy(
        desc("degree"), "id"
    )
    return [row.id for row in ranked_hubs.take(WORD_BITS)]


@dataclass(frozen=True)
class Distances:
    """Distances from the source batches in ``teams`` to a set of targets that includes the sources.

    ``avoiding`` holds the BFS levels with the landmark hubs removed. ``to_hubs`` holds ``id, hub,
    hops``, or is None if there are no landmarks. The ``within`` columns identify separate graphs.
    """

    teams: DataFrame
    avoiding: DataFrame
    to_hubs: DataFrame | None
    max_hops: int
    within: Sequence[str] = ()

    @classmethod
    def search(
        cls,
        arcs: DataFrame,
        source_batches: DataFrame,
        hot_keys: HotKeys,
        landmarks: Sequence[int],
        max_hops: int,
        graph_keys: Sequence[str] = (),
        final_hop_arcs: Sequence[DataFrame] = (),
    ) -> Distances:
        """Run ``breadth_first_search`` from the sources without traversing the ``landmarks``."""
        if not landmarks:
            levels = breadth_first_search(
                arcs, source_batches, hot_keys, max_hops, graph_keys, final_hop_arcs
            )
            return cls(source_batches, levels, None, max_hops, graph_keys)
        bitsets = BitSets()
        landmark_ids = lit(list(landmarks)).cast("array<bigint>")
        hub_sources = (
            source_batches.selectExpr(*graph_keys, "0L AS team")
            .distinct()
            .select("*", posexplode(landmark_ids).alias("hub", "id"))
            .withColumn("members", expr(bitsets.single("hub")))
        )
        avoids_hubs = ~col("id").isin(landmarks) & ~col("neighbor").isin(landmarks)
        final_non_hub_arcs = [
            hop_arcs.filter(avoids_hubs) for hop_arcs in final_hop_arcs
        ]
        direct_levels, hub_levels = run_concurrently(
            source_batches.sparkSession,
            lambda: breadth_first_search(
                arcs.filter(avoids_hubs),
                source_batches,
                hot_keys,
                max_hops,
                graph_keys,
                final_non_hub_arcs,
            ),
            lambda: breadth_first_search(
                arcs, hub_sources, hot_keys, max_hops, graph_keys, final_hop_arcs
            ),
        )
        to_hubs = (
            hub_levels.selectExpr(
                "*", f"explode(sequence(0, {len(landmarks) - 1})) AS hub"
            )
            .filter(bitsets.contains("members", "hub"))
            .select(*graph_keys, "id", "hub", "hops")
        )
        return cls(source_batches, direct_levels, to_hubs, max_hops, graph_keys)

    def to(self, targets: DataFrame) -> Distances:
        """Filter to the distinct ``targets``, whose columns other than ``id`` become ``within``."""
        join_keys = [*self.within, "id"]
        graph_keys = targets.drop("id").columns
        to_hubs = (
            None if self.to_hubs is None else self.to_hubs.join(targets, join_keys)
        )
        direct_levels = self.avoiding.join(targets, join_keys)
        return Distances(self.teams, direct_levels, to_hubs, self.max_hops, graph_keys)

    def levels(self) -> DataFrame:
        """Return the BFS levels including paths through hubs, expanded per batch and target."""
        if self.to_hubs is None:
            return self.avoiding
        zones = _Zones([self])
        hub_paths = zones.per_target(zones.through_hubs(self))
        paths = hub_paths.drop("zone").unionByName(self.avoiding)
        return _keep_min_hops(paths, [*self.within, "team", "id"], self.max_hops)

    def pairs(self) -> DataFrame:
        """Return ``id, hops, source`` for every reachable source-target pair."""
        return explode_sources(self.levels(), self.teams)

    def count_pairs(self) -> DataFrame:
        """Count source-target pairs by distance as ``hops, n_pairs``, excluding self-pairs."""
        if self.to_hubs is None:
            return count_pairs(self.avoiding, *self.within)
        (levels,) = weighted_levels(self)
        return _sum_pair_counts(self.within, _with_pair_counts(levels))

    def count_per_target(self) -> DataFrame:
        """Count the sources at each distance from each target, as ``id, hops, n_pairs``."""
        vertex_keys = [*self.within, "id"]
        if self.to_hubs is None:
            return count_pairs(self.avoiding, *vertex_keys)
        zones = _Zones([self])
        hub_paths = zones.through_hubs(self)
        base_counts = zones.per_target(count_pairs(hub_paths, *self.within, "zone"))
        return _sum_pair_counts(
            vertex_keys,
            base_counts,
            _with_pair_counts(zones.corrections(self, hub_paths)),
        )


def weighted_levels(*searches: Distances) -> list[DataFrame]:
    """Return BFS levels with a ``weight`` per row, for searches from the same source batches.

    Each row either represents a whole zone or corrects one target in it. Rows from different
    searches describe the same pairs if they match on ``team, zone, id, weight`` under null-safe
    equality.
    """
    if all(search.to_hubs is None for search in searches):
        return [
            search.avoiding.selectExpr("*", "'' AS zone", "1L AS weight")
            for search in searches
        ]
    zones = _Zones(searches)
    results = []
    for search in searches:
        hub_paths = zones.through_hubs(search)
        zone_levels = hub_paths.join(zones.sizes, [*search.within, "zone"])
        corrections = zones.corrections(search, hub_paths)
        results.append(corrections.unionByName(zone_levels, allowMissingColumns=True))
    return results


class _Zones:
    """Targets grouped by their distances to the landmark hubs of one or more searches."""

    def __init__(self, searches: Sequence[Distances]):
        self._within = graph_keys = list(searches[0].within)
        hub_distances = _union_all(
            search.to_hubs.withColumn("search", lit(search_index))
            for search_index, search in enumerate(searches)
            if search.to_hubs is not None
        )
        # XOR the row hashes into a 128-bit digest to avoid collecting the distances into a list.
        hash_exprs = [
            f"hex(bit_xor(xxhash64({seed}, search, hub, hops)))" for seed in (1, 2)
        ]
        zone = expr(f"concat_ws('-', {', '.join(hash_exprs)}) AS zone")
        self.of_target = materialize(hub_distances.groupBy(*graph_keys, "id").agg(zone))
        self.sizes = self.of_target.groupBy(*graph_keys, "zone").agg(
            expr("count(1) AS weight")
        )
        self._populous = HotKeys.of(self.of_target, "zone")
        direct_targets = _union_all(
            search.avoiding.select(*graph_keys, "team", "id") for search in searches
        )
        self._met_directly = direct_targets.distinct().join(
            self.of_target, [*graph_keys, "id"]
        )

    def per_target(self, zone_rows: DataFrame) -> DataFrame:
        return self._populous.join(self.of_target, zone_rows, "zone", also=self._within)

    def through_hubs(self, search: Distances) -> DataFrame:
        """Return ``team, zone, members, hops`` for the shortest paths that include a hub."""
        graph_keys = self._within
        bitsets = BitSets.like(search.teams, "members")
        if search.to_hubs is None:
            return search.avoiding.drop("id").withColumn("zone", lit("")).limit(0)
        source_to_hub = (
            search.teams.join(search.to_hubs, [*graph_keys, "id"])
            .groupBy(*graph_keys, "team", "hub", col("hops").alias("inward"))
            .agg(expr(f"{bitsets.union_agg('members')} AS members"))
        )
        hub_to_zone = save(
            search.to_hubs.join(self.of_target, [*graph_keys, "id"])
            .selectExpr(*graph_keys, "zone", "hub", "hops AS outward")
            .distinct()
        )
        hot_keys = HotKeys.spreading(source_to_hub.sparkSession, range(WORD_BITS))
        paths = (
            hot_keys.join(
                source_to_hub,
                hub_to_zone.rows,
                "hub",
                also=graph_keys,
                n_few=hub_to_zone.n_rows,
            )
            .withColumn("hops", expr("inward + outward"))
            .filter(col("hops") <= search.max_hops)
        )
        return materialize(
            _keep_min_hops(paths, [*graph_keys, "team", "zone"], search.max_hops)
        )

    def corrections(self, search: Distances, hub_paths: DataFrame) -> DataFrame:
        """Replace zone-level rows with exact ones where a batch also reaches a target without hubs."""
        graph_keys = self._within
        zone_levels = materialize(
            self._met_directly.join(hub_paths, [*graph_keys, "team", "zone"])
        )
        direct_levels = search.avoiding.join(
            self.of_target, [*graph_keys, "id"], "left"
        )
        keys = [*graph_keys, "team", "zone", "id"]
        exact_levels = _keep_min_hops(
            zone_levels.unionByName(direct_levels), keys, search.max_hops
        )
        retractions = zone_levels.selectExpr("*", "-1L AS weight")
        return exact_levels.selectExpr("*", "1L AS weight").unionByName(retractions)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _keep_min_hops(paths: DataFrame, keys: Sequence[str], max_hops: int) -> DataFrame:
    """For each key, keep each source in ``members`` only at its minimum ``hops``."""
    bitsets = BitSets.like(paths, "members")
    level_exprs = ", ".join(
        bitsets.first_at_agg("members", "hops", n) for n in range(max_hops + 1)
    )
    return (
        paths.groupBy(*keys)
        .agg(expr(f"array({level_exprs}) AS levels"))
        .selectExpr(*keys, "posexplode(levels) AS (hops, members)")
        .filter(f"{bitsets.size('members')} > 0")
    )


def _with_pair_counts(levels: DataFrame) -> DataFrame:
    n_members = BitSets.like(levels, "members").size("members")
    return levels.withColumn("n_pairs", expr(f"weight * {n_members}"))


def _sum_pair_counts(group_cols: Sequence[str], *dfs: DataFrame) -> DataFrame:
    counts = sum_by_key(
        [*group_cols, "hops"],
        *(df.select(*group_cols, "hops", "n_pairs") for df in dfs),
    )
    return counts.filter("hops > 0 AND n_pairs > 0")
