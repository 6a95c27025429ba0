"""Streaming jobs that maintain graph metrics.

Late data is never dropped, so there are no watermarks and the state grows with the graph. The jobs
take the same arguments as those in ``graphgauge.streaming.edges``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from graphgauge.functions import measures
from graphgauge.operators.graph import (
    to_symmetric_arcs,
    simple_edges,
    add_canonical_endpoints,
)
from graphgauge.operators.triangles import (
    explode_triangle_vertices,
    triangles_for_edges,
)
from graphgauge.plans.concurrency import run_concurrently
from graphgauge.plans.ranking import global_cumulative_window
from graphgauge.plans.scratch import ScratchTable, materialize, save, scratch_scope
from graphgauge.plans.tallies import sum_by_key
from graphgauge.sources.files import Folder
from graphgauge.sources.store import parse_block_lines
from graphgauge.streaming.edges import EDGE_KEY, EDGE_KEY_SCHEMA
from graphgauge.streaming.runner import RunningJob, start_foreach_batch
from graphgauge.streaming.tables import UpsertTable

_DAILY_COUNTS = ("n_events", "n_late", "n_active", "n_new_edges")


def track_degrees(events: DataFrame, path: str, every: str | None = None) -> RunningJob:
    """Track the number of distinct neighbours of each vertex."""
    job_dir = Folder(events.sparkSession, path)
    table = UpsertTable(job_dir / "degrees", ["id"], "id bigint, degree bigint")
    degrees = (
        to_symmetric_arcs(simple_edges(events))
        .groupBy("id")
        .agg(expr("count(1) AS degree"))
    )
    return RunningJob(
        table, [start_foreach_batch(degrees, table.upsert, job_dir, every)]
    )


def track_triangles(
    events: DataFrame, path: str, every: str | None = None
) -> RunningJob:
    """Track the triangle count of each vertex that belongs to at least one triangle."""
    job_dir = Folder(events.sparkSession, path)
    edges_table = UpsertTable(
        job_dir / "edges", EDGE_KEY, f"{EDGE_KEY_SCHEMA}, arrived bigint"
    )
    counts_table = UpsertTable(
        job_dir / "triangles", ["id"], "id bigint, n_triangles bigint"
    )

    def process_batch(new_edges: DataFrame, batch_id: int) -> None:
        edges_table.upsert(
            new_edges.selectExpr("*", f"{batch_id}L AS arrived"), batch_id
        )
        if not counts_table.has_batch(batch_id):
            all_edges = edges_table.history(batch_id + 1)
            n_edges = edges_table.n_rows(batch_id + 1)
            n_new = n_edges - edges_table.n_rows(batch_id)
            with scratch_scope():
                new_triangles = triangles_for_edges(
                    all_edges, f"arrived = {batch_id}", sizes=(n_new, n_edges)
                )
                deltas = sum_by_key(
                    ["id"], explode_triangle_vertices(new_triangles, "1 AS n_triangles")
                )
                counts_table.add(materialize(deltas), batch_id)

    return RunningJob(
        counts_table,
        [start_foreach_batch(simple_edges(events), process_batch, job_dir, every)],
    )


def track_daily_stats(
    events: DataFrame, path: str, every: str | None = None
) -> RunningJob:
    """Track daily counts of events, late events, active vertices and first-seen edges.

    Events are counted by creation date, so a late event updates that date's counts. If it predates
    its edge's first-seen date, the edge is also subtracted from the date it was counted on before.
    """
    job_dir = Folder(events.sparkSession, path)
    active_table = UpsertTable(
        job_dir / "active", ["event_date", "id"], "event_date date, id bigint"
    )
    first_seen_table = UpsertTable(
        job_dir / "births", EDGE_KEY, f"{EDGE_KEY_SCHEMA}, born date, was_born date"
    )
    counts_schema = ", ".join(f"{name} bigint" for name in _DAILY_COUNTS)
    daily_table = UpsertTable(
        job_dir / "days", ["event_date"], f"event_date date, {counts_schema}"
    )
    dated_events = add_canonical_endpoints(
        events.filter("created_at IS NOT NULL")
    ).selectExpr(
        "event_id",
        *EDGE_KEY,
        "date(created_at) AS event_date",
        "loaded_at > created_at + INTERVAL 24 HOURS AS late",
    )

    def process_batch(new_events: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_events = save(new_events)
            deltas = sum_by_key(
                ["event_date"],
                batch_events.rows.selectExpr(
                    "event_date", "1 AS n_events", "int(late) AS n_late"
                ),
                *run_concurrently(
                    batch_events.rows.sparkSession,
                    lambda: _upsert_active_vertices(
                        batch_events, active_table, batch_id
                    ),
                    lambda: _upsert_edge_first_seen(
                        batch_events, first_seen_table, batch_id
                    ),
                ),
            )
            daily_table.add(materialize(deltas), batch_id)

    deduplicated = dated_events.dropDuplicates(["event_id"])
    return RunningJob(
        daily_table, [start_foreach_batch(deduplicated, process_batch, job_dir, every)]
    )


def _upsert_active_vertices(
    events: ScratchTable, table: UpsertTable, batch_id: int
) -> DataFrame:
    """Upsert each day's newly active vertices and return the ``n_active`` deltas."""
    endpoints = (
        to_symmetric_arcs(events.rows, "event_date").select(*table.keys).distinct()
    )
    existing = table.look_up(endpoints, batch_id, at_most=2 * events.n_rows)
    newly_active = table.record(
        endpoints.join(existing, list(table.keys), "left_anti"), batch_id
    )
    return newly_active.selectExpr("event_date", "1 AS n_active")


def _upsert_edge_first_seen(
    events: ScratchTable, table: UpsertTable, batch_id: int
) -> DataFrame:
    """Upsert new or earlier first-seen dates for edges and return the ``n_new_edges`` deltas."""
    non_loop_events = events.rows.filter("low_id <> high_id")
    first_seen = non_loop_events.groupBy(*EDGE_KEY).agg(expr("min(event_date) AS born"))
    existing = table.look_up(first_seen, batch_id, at_most=events.n_rows)
    previous = existing.selectExpr(*EDGE_KEY, "born AS was_born")
    updates = first_seen.join(previous, list(EDGE_KEY), "left").filter(
        "was_born IS NULL OR born < was_born"
    )
    upserted = table.record(updates, batch_id)
    deltas = upserted.selectExpr(
        "stack(2, born, 1, was_born, -1) AS (event_date, n_new_edges)"
    )
    return deltas.filter("event_date IS NOT NULL")


def track_block_estimates(
    lines: DataFrame, path: str, every: str | None = None
) -> RunningJob:
    """Track cumulative degree estimates for each block received, in block number order."""
    job_dir = Folder(lines.sparkSession, path)
    sums_table = UpsertTable(
        job_dir / "sums",
        ["block"],
        "block int, n_vertices bigint, n_entries bigint,"
        " n_positive bigint, log_sum double, smallest bigint, largest bigint",
    )
    estimates_table = UpsertTable(
        job_dir / "estimates",
        ["block"],
        "block int, n_vertices bigint, avg_degree double, max_degree bigint,"
        " power_law_exponent double",
    )
    block_sums = (
        parse_block_lines(lines)
        .groupBy("block")
        .agg(
            expr("count(1) AS n_vertices"),
            expr("sum(degree) AS n_entries"),
            *(value.alias(name) for name, value in measures.degree_moments().items()),
        )
    )

    def process_batch(changed_blocks: DataFrame, batch_id: int) -> None:
        sums_table.upsert(changed_blocks, batch_id)
        estimates_table.upsert(
            _cumulative_estimates(sums_table.read(batch_id + 1)), batch_id
        )

    return RunningJob(
        estimates_table,
        [start_foreach_batch(block_sums, process_batch, job_dir, every)],
    )


def _cumulative_estimates(block_sums: DataFrame) -> DataFrame:
    window = global_cumulative_window("block")
    n_vertices = F.sum("n_vertices").over(window)
    max_degree = F.max("largest").over(window)
    exponent = measures.tail_exponent(
        F.sum("n_positive").over(window),
        F.sum("log_sum").over(window),
        F.min("smallest").over(window),
        max_degree,
    )
    return block_sums.select(
        "block",
        n_vertices.alias("n_vertices"),
        (F.sum("n_entries").over(window) / n_vertices).alias("avg_degree"),
        max_degree.alias("max_degree"),
        exponent.alias("power_law_exponent"),
    )
