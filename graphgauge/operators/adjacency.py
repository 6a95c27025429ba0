"""Conversions between edge lists and sorted, labelled adjacency lists."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    from_json,
    get,
    greatest,
    lit,
    when,
)

from graphgauge.functions.formats import IN, OUT, UNDIRECTED, format_entries
from graphgauge.operators.graph import drop_null_endpoints, edge_vertices, simple_edges
from graphgauge.plans.broadcast import collect_if_small
from graphgauge.plans.concurrency import run_concurrently
from graphgauge.plans.ranking import (
    global_rank,
    running_total_by_range,
    running_total_by_window,
)
from graphgauge.plans.scratch import materialize
from graphgauge.plans.skew import HotKeys

ADJACENCY_COLUMNS = ("id", "degree", "start", "neighbors", "labels")
ADJACENCY_SCHEMA = "id bigint, degree bigint, start bigint, neighbors array<bigint>, labels array<string>"
SEGMENT_SIZE = 1000


def undirected_adjacency(
    edges: DataFrame, simplify: bool = False, segment_size: int = SEGMENT_SIZE
) -> DataFrame:
    """Build adjacency lists sorted by neighbour, with a ``u`` entry at both endpoints of each edge.

    Duplicate edges produce duplicate entries and a self-loop produces two entries, unless
    ``simplify`` is set, which removes duplicates and self-loops first.
    """
    if simplify:
        edges = materialize(simple_edges(edges).toDF("src", "dst"))
    return _build_bidirectional_lists(edges, UNDIRECTED, UNDIRECTED, segment_size)


def directed_adjacency(edges: DataFrame, segment_size: int = SEGMENT_SIZE) -> DataFrame:
    """Build adjacency lists with each edge labelled ``o`` at its source and ``i`` at its target.

    Entries are sorted by neighbour, with ``o`` before ``i`` for the same neighbour.
    """
    return _build_bidirectional_lists(edges, OUT, IN, segment_size)


def _build_bidirectional_lists(
    edges: DataFrame, source_label: str, target_label: str, segment_size: int
) -> DataFrame:
    entries = drop_null_endpoints(edges).selectExpr(
        f"stack(2, src, dst, 0, '{source_label}', dst, src, 1, '{target_label}')"
        " AS (id, neighbor, tie, label)"
    )
    return collect_entries(entries, segment_size)


def collect_entries(entries: DataFrame, segment_size: int = SEGMENT_SIZE) -> DataFrame:
    """Aggregate ``id, neighbor, tie, label`` rows into lists sorted by ``neighbor`` and ``tie``.

    Positions are assigned before aggregation, so no group exceeds ``segment_size``. Non-hub lists
    need one shuffle. Hub entries are range-partitioned for sorting, with duplicates pre-aggregated
    into counts. ``entries`` is scanned more than once, so it should be materialized.
    """
    hubs = HotKeys.of(entries, "id")
    sort_cols = ["neighbor", "tie"]
    copies = col("copies")
    non_hub_entries, hub_entries = hubs.split(entries, "id")
    non_hub_entries = non_hub_entries.withColumn("copies", lit(1))
    adjacency = _build_segments(
        running_total_by_window(non_hub_entries, ["id"], sort_cols, copies),
        segment_size,
    )
    if not hubs:
        return adjacency
    hub_counts = hub_entries.groupBy(entries.columns).agg(expr("count(1) AS copies"))
    return adjacency.unionByName(
        _build_segments(
            running_total_by_range(hub_counts, "id", sort_cols, copies), segment_size
        )
    )


def _build_segments(positioned_entries: DataFrame, segment_size: int) -> DataFrame:
    """Group entries into segments, run-length encoding duplicates in each segment they span."""
    runs = positioned_entries.selectExpr(
        "*",
        f"explode(sequence(before div {segment_size} * {segment_size}, before + copies - 1, {segment_size})) AS start",
    ).selectExpr(
        "id",
        "total AS degree",
        "start",
        "struct(neighbor, tie, label,"
        f" int(least(before + copies, start + {segment_size}) - greatest(before, start)) AS n) AS run",
    )
    return (
        runs.groupBy("id", "degree", "start")
        .agg(
            expr("sort_array(collect_list(run)) AS runs"), expr("max(run.n) AS longest")
        )
        .selectExpr(
            "id",
            "degree",
            "start",
            _expand_runs_sql("neighbor"),
            _expand_runs_sql("label"),
        )
    )


def _expand_runs_sql(field: str) -> str:
    expanded_sql = f"flatten(transform(runs, run -> array_repeat(run.{field}, run.n)))"
    return f"if(longest = 1, runs.{field}, {expanded_sql}) AS {field}s"


def split_into_segments(
    adjacency: DataFrame, segment_size: int = SEGMENT_SIZE
) -> DataFrame:
    """Split rows with more than ``segment_size`` entries, such as long lists parsed from text."""
    offsets = expr(
        f"explode(sequence(0, greatest(size(neighbors) - 1, 0), {segment_size}))"
    )
    slices = {
        name: F.slice(name, col("_step") + 1, segment_size)
        for name in ("neighbors", "labels")
    }
    segments = adjacency.withColumn("_step", offsets).withColumns(
        {"start": expr("start + _step"), **slices}
    )
    return segments.drop("_step")


def select_vertices(adjacency: DataFrame) -> DataFrame:
    """Return one row per vertex, without the ``start``, ``neighbors`` and ``labels`` columns."""
    return adjacency.filter("start = 0").drop("start", "neighbors", "labels")


def count_entries(adjacency: DataFrame) -> int:
    """Return the total number of adjacency entries by summing the vertex degrees."""
    return select_vertices(adjacency).agg(F.sum("degree")).first()[0] or 0


def adjacency_to_arcs(adjacency: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode adjacency lists into one ``id, neighbor`` row per entry."""
    return adjacency.selectExpr(
        *keep_cols, "id", "explode_outer(neighbors) AS neighbor"
    ).filter("neighbor IS NOT NULL")


def explode_entries(
    adjacency: DataFrame, *keep_cols: str, keep_empty: bool = False
) -> DataFrame:
    """Return one ``id, position, neighbor, label`` row per entry, with zero-based positions.

    With ``keep_empty``, an empty list produces one row whose entry columns are null.
    """
    entries = adjacency.selectExpr(
        *keep_cols,
        "id",
        "start",
        "posexplode_outer(arrays_zip(neighbors, labels)) AS (step, entry)",
    ).selectExpr(
        *keep_cols,
        "id",
        "start + step AS position",
        "entry.neighbors AS neighbor",
        "entry.labels AS label",
    )
    return entries if keep_empty else entries.filter("position IS NOT NULL")


def find_hubs(adjacency: DataFrame, n_entries: int | None = None) -> HotKeys:
    """Find the hot keys in the ``id`` and ``neighbor`` columns of the adjacency entries."""
    return HotKeys.of(adjacency_to_arcs(adjacency), "id", "neighbor", n_rows=n_entries)


def format_adjacency_lines(
    adjacency: DataFrame, *keep_cols: str, together: str | None = None
) -> DataFrame:
    """Return one ``id, degree, line`` row per vertex, with its list serialized as text.

    A line is a single record, so this is the only place where a hub's segments are merged. Lists
    with more than about 100 million entries must stay in Parquet. If ``together`` names one of
    ``keep_cols``, the output is partitioned by that column without a second shuffle.
    """
    entries_sql = (
        "array_join(sort_array(collect_list(struct(start, entries))).entries, ',')"
    )
    segments = adjacency.select(
        "id", *keep_cols, "degree", "start", format_entries().alias("entries")
    )
    if together:
        segments = segments.repartition(together)
    return segments.groupBy("id", *keep_cols, "degree").agg(
        expr(f"concat(id, ':', {entries_sql}) AS line")
    )


def chunk_vertices(vertices: DataFrame, lists_per_chunk: int) -> DataFrame:
    """Assign each distinct vertex a consecutive ``id_rank`` in id order, and a ``chunk``."""
    if lists_per_chunk < 1:
        raise ValueError(f"a chunk needs at least one list, not {lists_per_chunk}")
    ranked = global_rank(vertices.select("id"), ["id"], "id_rank")
    return ranked.selectExpr(
        "id", "id_rank", f"id_rank div {int(lists_per_chunk)} AS chunk"
    )


def chunk_adjacency(
    edges: DataFrame, directed: bool, lists_per_chunk: int
) -> DataFrame:
    """Build adjacency lists from materialized edges and assign each a ``chunk`` by id range.

    Only the ids are ranked. Chunks are assigned by binary search over their lower bounds, falling
    back to a join if there are too many bounds to send to every task.
    """
    adjacency, chunks = run_concurrently(
        edges.sparkSession,
        lambda: directed_adjacency(edges) if directed else undirected_adjacency(edges),
        lambda: chunk_vertices(
            edge_vertices(drop_null_endpoints(edges)), lists_per_chunk
        ),
    )
    chunk_starts = collect_if_small(
        chunks.filter(col("id_rank") % lists_per_chunk == 0).select("id")
    )
    if chunk_starts is None:
        return adjacency.join(chunks.select("id", "chunk"), "id")
    lower_bounds = from_json(
        lit(json.dumps(sorted(row.id for row in chunk_starts))), "array<bigint>"
    )
    steps = lit([1 << bit for bit in range(len(chunk_starts).bit_length(), -1, -1)])

    def binary_search_step(chunk: Column, step: Column) -> Column:
        return when(
            get(lower_bounds, chunk + step) <= col("id"), chunk + step
        ).otherwise(chunk)

    return adjacency.withColumn(
        "chunk", aggregate(steps, lit(0), binary_search_step).cast("bigint")
    )


def reconstruct_edges(adjacency: DataFrame) -> DataFrame:
    """Reconstruct directed edges from labelled lists, with the entry count at each endpoint.

    ``copies`` is the larger of the two counts, which recovers edges missing from one endpoint.
    """
    is_incoming = f"label = '{IN}'"
    return (
        explode_entries(adjacency)
        .groupBy(
            expr(f"if({is_incoming}, neighbor, id) AS src"),
            expr(f"if({is_incoming}, id, neighbor) AS dst"),
        )
        .agg(
            expr(f"count_if(NOT {is_incoming}) AS n_at_source"),
            expr(f"count_if({is_incoming}) AS n_at_target"),
        )
        .withColumn("copies", greatest("n_at_source", "n_at_target"))
    )
