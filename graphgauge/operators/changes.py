"""Process edge additions and removals with the schema ``change_id, src, dst, op, changed_at``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, get, lit

from graphgauge.functions.formats import UNDIRECTED
from graphgauge.functions.hashing import DEFAULT_SEED, seeded_random_int
from graphgauge.operators.adjacency import (
    ADJACENCY_COLUMNS,
    adjacency_to_arcs,
    collect_entries,
    explode_entries,
    select_vertices,
)
from graphgauge.operators.graph import (
    to_symmetric_arcs,
    edge_vertices,
    flag_endpoints,
    add_canonical_endpoints,
)
from graphgauge.operators.sampling import repartition_by_block
from graphgauge.operators.triangles import (
    explode_triangle_vertices,
    triangle_counts_for_vertices,
    triangles_for_edges,
)
from graphgauge.plans.broadcast import broadcast_if_small
from graphgauge.plans.scratch import materialize, save

_NORMALIZED_OP_SQL = "lower(trim(op))"


def _invalid_reason() -> Column:
    return expr(f"""CASE
            WHEN change_id IS NULL OR src IS NULL OR dst IS NULL OR op IS NULL
                OR changed_at IS NULL THEN 'missing_value'
            WHEN {_NORMALIZED_OP_SQL} NOT IN ('add', 'remove') THEN 'unknown_op'
        END""")


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return rows with no missing values whose trimmed, lowercased ``op`` is add or remove."""
    return changes.filter(_invalid_reason().isNull())


def filter_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with a ``reason`` column."""
    return changes.withColumn("reason", _invalid_reason()).filter("reason IS NOT NULL")


def get_latest_edge_states(changes: DataFrame) -> DataFrame:
    """Return ``low_id, high_id, present, change_id, n_changes`` for each edge with a valid change.

    The latest change by ``changed_at`` and then ``change_id`` determines the state, so arrival
    order does not matter. ``n_changes`` counts rows, including duplicates. The input may be a
    streaming DataFrame.
    """
    latest_change_sql = f"max(struct(changed_at, change_id, {_NORMALIZED_OP_SQL} = 'add' AS present)) AS latest"
    return (
        add_canonical_endpoints(filter_valid_changes(changes))
        .groupBy("low_id", "high_id")
        .agg(expr(latest_change_sql), expr("count(1) AS n_changes"))
        .select("low_id", "high_id", "latest.present", "latest.change_id", "n_changes")
    )


def apply_changes(
    adjacency: DataFrame,
    changes: DataFrame,
    blocks: Sequence[int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply edge changes to the stored adjacency lists. The operation is idempotent.

    All entries of a changed edge are deleted, and one ``u`` entry is inserted at each endpoint if
    its latest state is present. Existing vertices keep their block, new vertices are randomly
    assigned to one of ``blocks``, and changed vertices left without entries are dropped.
    Unaffected lists that are sorted or empty pass through unchanged.
    """
    edge_states = materialize(
        get_latest_edge_states(changes).select("low_id", "high_id", "present")
    )
    affected_ids = (
        to_symmetric_arcs(edge_states)
        .select("id")
        .union(_find_unsorted_segmented_lists(adjacency))
        .distinct()
    )
    affected_table = save(affected_ids.selectExpr("id", "true AS touched"))
    affected_lookup = broadcast_if_small(affected_table.rows, affected_table.n_rows)
    stored = adjacency.select(*ADJACENCY_COLUMNS, "block").join(
        affected_lookup, "id", "left"
    )
    is_unchanged = "touched IS NULL AND neighbors = sort_array(neighbors)"
    stale = materialize(stored.filter(f"NOT ({is_unchanged})"))

    retained_entries = (
        explode_entries(stale)
        .join(to_symmetric_arcs(edge_states), ["id", "neighbor"], "left_anti")
        .selectExpr("id", "neighbor", "position AS tie", "label")
    )
    added_entries = to_symmetric_arcs(
        edge_states.filter("present"), "0L AS tie", f"'{UNDIRECTED}' AS label"
    )
    candidate_blocks = expr(
        f"array({', '.join(str(int(block)) for block in sorted(blocks))})"
    )
    random_block = get(
        candidate_blocks,
        seeded_random_int(max(len(blocks), 1), "place", seed, "id").cast("int"),
    )
    rebuilt = (
        collect_entries(materialize(retained_entries.unionByName(added_entries)))
        .join(select_vertices(stale).select("id", "block"), "id", "left")
        .withColumn("block", coalesce("block", random_block))
    )
    unchanged = stored.filter(is_unchanged).drop("touched")
    return unchanged.unionByName(repartition_by_block(rebuilt))


def _find_unsorted_segmented_lists(adjacency: DataFrame) -> DataFrame:
    """Return the ``id`` of multi-segment lists that are unsorted within or across segments."""
    boundaries = adjacency.filter("degree > size(neighbors)").selectExpr(
        "id",
        "neighbors <> sort_array(neighbors) AS unsorted",
        "stack(2, start, bigint(null), array_min(neighbors),"
        " start + size(neighbors), array_max(neighbors), null) AS (seam, ending, opening)",
    )
    is_unsorted = expr("bool_or(unsorted) OR max(ending) > max(opening) AS faulty")
    return (
        boundaries.groupBy("id", "seam").agg(is_unsorted).filter("faulty").select("id")
    )


def triangles_after_changes(adjacency: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``id, triangles_before, triangles_after`` for vertices whose triangle count changes.

    Per-vertex deltas are computed from the triangles that contain a changed edge. Full counts are
    then computed only for vertices with a non-zero delta.
    """
    before_bit = 1
    after_bit = 2
    not_self_loop = "low_id <> high_id"
    arcs = add_canonical_endpoints(adjacency_to_arcs(adjacency), "id", "neighbor")
    stored_edges = arcs.filter(not_self_loop).select("low_id", "high_id")
    edge_states = materialize(get_latest_edge_states(changes).filter(not_self_loop))
    changed_endpoints = save(edge_vertices(edge_states, "low_id", "high_id"))
    version_mask_sql = f"if(max(stored), {before_bit}, 0) + if(coalesce(max(present), true), {after_bit}, 0)"
    incident_edges = materialize(
        flag_endpoints(stored_edges, changed_endpoints)
        .filter("low_hit OR high_hit")
        .withColumn("stored", lit(True))
        .unionByName(edge_states, allowMissingColumns=True)
        .groupBy("low_id", "high_id")
        .agg(expr(f"{version_mask_sql} AS graphs"))
        .filter("graphs > 0")
    )
    changed_triangles = triangles_for_edges(
        incident_edges, f"graphs <> {before_bit | after_bit}", tag="graphs"
    )
    deltas = materialize(
        explode_triangle_vertices(changed_triangles, "ab & ac & bc AS graphs")
        .groupBy("id")
        .agg(
            expr(
                f"count_if(graphs = {after_bit}) - count_if(graphs = {before_bit}) AS gain"
            )
        )
        .filter("gain <> 0")
    )
    return deltas.join(
        triangle_counts_for_vertices(stored_edges, deltas), "id"
    ).selectExpr(
        "id", "n_triangles AS triangles_before", "n_triangles + gain AS triangles_after"
    )
