"""K-core decomposition.

A vertex's core number is the largest ``k`` for which it belongs to a subgraph with minimum degree
``k``. Upper bounds are initialised to the degrees and decreased until they are exact. Most bounds
change in the early iterations, so all are recomputed. Later iterations are long cascades that
affect only a few vertices each, so they are processed incrementally. A cascade along a chain is
resolved in a single shortcut step using connected components.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
)

from graphgauge.functions import measures
from graphgauge.operators.components import component_labels
from graphgauge.operators.graph import Graph, to_symmetric_arcs
from graphgauge.operators.traversal import cached_arcs
from graphgauge.plans.scratch import materialize, scan_tables, save, scratch_scope
from graphgauge.plans.sizing import small_tasks
from graphgauge.plans.skew import HotKeys
from graphgauge.plans.tallies import sum_by_key

# Full passes continue while they reduce the sum of the bounds by more than this fraction.
_WORTHWHILE_FALL = 0.03
# Prune the edges to the active subgraph whenever it has shrunk by this factor.
_WORTHWHILE_SHRINKING = 2
# A cascade shortcut costs about this many peeling steps. Back off exponentially if it saves fewer.
_STEPS_PER_LEAP = 8
# Rewriting the candidate table costs about as much as this many scans of it.
_SCANS_PER_REWRITE = 16

_SEAT = ["id", "level"]
_JUST_LOST = "slack < 0 AND NOT announced"


def core_numbers(graph: Graph) -> DataFrame:
    """Return ``id, degree, core_number`` for every vertex of a simple graph."""
    spark = graph.edges.sparkSession
    with small_tasks(spark, graph.n_pairs), cached_arcs(graph.arcs, graph.hubs) as arcs:
        bounds = _tighten_bounds(graph, arcs.leaving)
        candidates = _CoreCandidates(
            _initial_core_candidates(
                _compute_support(graph, arcs.leaving, bounds), bounds
            )
        )
        removed = _peel(graph, arcs.leaving, candidates)
    removed = removed.groupBy("id").agg(expr("min(level) - 1 AS highest_kept"))
    return bounds.join(removed, "id", "left").selectExpr(
        "id", "degree", "int(least(bound, highest_kept)) AS core_number"
    )


def _compute_support(graph: Graph, join_arcs: Callable, bounds: DataFrame) -> DataFrame:
    """Return ``id, level, support``: the number of neighbours with a bound of at least ``level``.

    There is one row per distinct neighbour bound, so a hub's window partition stays small.
    ``next_level`` is the next lower level, and ``is_top`` flags the highest. ``join_arcs`` joins a
    DataFrame to the outgoing arcs of its vertices.
    """
    level_window = Window.partitionBy("id").orderBy(desc("level"))
    messages = join_arcs(bounds.select("id", "bound"), 2 * graph.n_vertices)
    non_hub_rows, hub_rows = graph.hubs.split(
        messages.selectExpr("neighbor AS id", "bound AS level"), "id"
    )
    return (
        non_hub_rows.selectExpr("*", "1L AS count")
        .union(hub_rows.groupBy(*_SEAT).count())
        .repartition("id")
        .groupBy(*_SEAT)
        .agg(expr("sum(count) AS count"))
        .select(
            "id",
            "level",
            F.sum("count").over(level_window).alias("support"),
            lead("level", default=0).over(level_window).alias("next_level"),
            (row_number().over(level_window) == 1).alias("is_top"),
        )
    )


def _tighten_bounds(graph: Graph, join_arcs: Callable) -> DataFrame:
    """Iteratively set each bound to the h-index of its neighbours' bounds (Lü et al., 2016)."""
    bounds = graph.degrees.selectExpr("id", "degree AS bound")
    bound_sum = 2 * graph.n_pairs
    previous_table = None
    while True:
        table = save(
            _compute_support(graph, join_arcs, bounds)
            .groupBy("id")
            .agg(
                expr("max(support) AS degree"),
                expr("max(least(level, support)) AS bound"),
            ),
            total=measures.total("bound"),
        )
        if previous_table is not None:
            previous_table.drop()
        if table.measured["total"] >= (1 - _WORTHWHILE_FALL) * bound_sum:
            return table.rows
        bounds = table.rows
        bound_sum = table.measured["total"]
        previous_table = table


def _initial_core_candidates(support: DataFrame, bounds: DataFrame) -> DataFrame:
    max_level_expr = "if(is_top, bound, least(level, bound))"
    return (
        support.join(bounds, "id")
        .filter("next_level < bound")
        .selectExpr("*", f"explode(sequence(next_level + 1, {max_level_expr})) AS k")
        .filter("k > 1")
        .selectExpr(
            "id", "k AS level", "degree", "if(k <= level, support, 0) - k AS slack"
        )
        .selectExpr("*", "false AS announced")
    )


def _progress_aggregates() -> dict[str, Column]:
    return {
        "n_lost": expr(f"count_if({_JUST_LOST})"),
        "n_costs": expr(f"sum(if({_JUST_LOST}, degree, 0))"),
        "lowest": expr(f"min(if({_JUST_LOST}, level, null))"),
        "highest": expr(f"max(if({_JUST_LOST}, level, null))"),
    }


class _CoreCandidates:
    """Peeling state ``id, level, degree, slack, announced``, split in two tables to limit writes.

    ``whole`` is a base snapshot of all candidates, and ``latest`` is the delta of those changed
    since. Slack only decreases, so the row with the lower slack is a candidate's current state.
    """

    def __init__(self, df: DataFrame):
        self.whole = self.latest = save(df, **_progress_aggregates())
        self._wasted_rows = 0
        self._cleanup = ExitStack()
        active = self.whole.rows.filter("slack >= 0")
        self._held = self._cleanup.enter_context(
            cached_arcs(active, HotKeys(), ["level"])
        )

    def close(self) -> None:
        self._cleanup.close()

    @property
    def n_lost(self) -> int:
        return self.latest.measured["n_lost"]

    @property
    def worth_merging(self) -> bool:
        return self._wasted_rows > self.whole.n_rows

    def charge(self, decrements: DataFrame) -> None:
        """Propagate the latest removals, reducing slack by ``decrements(id, level, cost)``."""
        base, delta = self.whole, self.latest
        updates = self._held.leaving(
            sum_by_key(_SEAT, decrements), delta.measured["n_costs"]
        )
        changed = delta.rows.filter(_JUST_LOST) if delta is base else delta.rows
        self.latest = save(
            changed.withColumns({"announced": expr("slack < 0"), "cost": lit(0)})
            .unionByName(updates)
            .groupBy(*_SEAT, "degree")
            .agg(
                expr("min(slack) - sum(cost) AS slack"),
                expr("max(announced) AS announced"),
            ),
            **_progress_aggregates(),
        )
        if delta is not base:
            delta.drop()
        self._wasted_rows += self.latest.n_rows
        if any(
            self.latest.measured[key] != base.measured[key]
            for key in ("lowest", "highest")
        ):
            self._wasted_rows += base.n_rows // _SCANS_PER_REWRITE

    def merged(self) -> _CoreCandidates:
        """Compact both tables into one, pruning surviving candidates on converged levels.

        A level with no new removals has converged.
        """
        if self.latest is self.whole:
            return self
        min_level = self.latest.measured["lowest"]
        max_level = self.latest.measured["highest"]
        compacted = _CoreCandidates(
            scan_tables([self.whole, self.latest])
            .filter(f"level BETWEEN {min_level} AND {max_level} OR slack < 0")
            .groupBy(*_SEAT, "degree")
            .agg(expr("min(slack) AS slack"), expr("max(announced) AS announced"))
        )
        self.close()
        self.whole.drop()
        self.latest.drop()
        return compacted


def _peel(graph: Graph, join_arcs: Callable, candidates: _CoreCandidates) -> DataFrame:
    """Return ``id, level`` for the cores that exclude a vertex even though its bound allows them.

    A vertex is a candidate on each level from 2 up to its bound, and ``slack`` is its number of
    candidate neighbours minus the level. A candidate with negative slack is removed, which
    decrements each neighbour's slack. All levels are peeled at once. ``announced`` records whether
    a removal has been propagated to the neighbours.
    """
    arcs, n_covered = graph.arcs, graph.n_vertices
    shortcut_interval = steps_left = _STEPS_PER_LEAP
    while candidates.n_lost:
        if candidates.worth_merging or not steps_left:
            candidates = candidates.merged()
        if not steps_left:
            with scratch_scope() as scope:
                cascaded = _CoreCandidates(
                    _cascade_removals(candidates.whole.rows, arcs, graph.hubs)
                )
                scope.keep(cascaded.whole)
            was_effective = cascaded.n_lost >= _STEPS_PER_LEAP * candidates.n_lost
            shortcut_interval = steps_left = (
                2 if was_effective else _STEPS_PER_LEAP * shortcut_interval
            )
            candidates.whole.drop()
            candidates = cascaded
        steps_left -= 1
        if candidates.whole.n_rows * _WORTHWHILE_SHRINKING <= n_covered:
            candidate_ids = candidates.whole.rows.select("id").distinct()
            arcs = to_symmetric_arcs(materialize(graph.edges_with(candidate_ids)))
            n_covered = candidates.whole.n_rows
        newly_removed = candidates.latest.rows.filter(_JUST_LOST).select(*_SEAT)
        if arcs is graph.arcs:
            messages = join_arcs(newly_removed, candidates.n_lost)
        else:
            messages = graph.hubs.join(
                arcs, newly_removed, "id", n_few=candidates.n_lost
            )
        candidates.charge(messages.selectExpr("neighbor AS id", "level", "1L AS cost"))
    candidates.close()
    return (
        candidates.whole.rows.union(candidates.latest.rows)
        .filter("slack < 0")
        .select(*_SEAT)
    )


def _cascade_removals(
    candidates: DataFrame, arcs: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Mark as removed all candidates connected to a new removal through zero-slack candidates.

    Peeling would remove them one after another, whereas connected components needs only a
    logarithmic number of passes.
    """
    at_risk = materialize(
        candidates.filter("slack <= 0 AND NOT announced").withColumn(
            "seat", monotonically_increasing_id()
        )
    )
    src_arcs = hubs.join(
        arcs.filter("id < neighbor"), at_risk.select("id", "level", "seat"), "id"
    )
    dst_candidates = at_risk.selectExpr("id AS neighbor", "level", "seat AS other")
    subgraph = Graph.simple(
        hubs.join(src_arcs, dst_candidates, "neighbor", also=["level"]), "seat", "other"
    )
    labelled = at_risk.join(component_labels(subgraph).toDF("seat", "chain"), "seat")
    removed_components = labelled.filter("slack < 0").select("chain").distinct()
    removed = labelled.join(materialize(removed_components), "chain").selectExpr(
        "id", "level", "-1L AS lost"
    )
    return candidates.join(removed, ["id", "level"], "left").selectExpr(
        "id", "level", "degree", "coalesce(lost, slack) AS slack", "announced"
    )
