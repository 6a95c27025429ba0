"""Backfill queries: each streaming job processes a full table in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphgauge.operators.degree import degree_distribution
from graphgauge.queries import sql
from graphgauge.queries.tables import Tables
from graphgauge.streaming import edges, measures
from graphgauge.streaming.runner import replay_lines, replay_rows

N_BATCHES = 3


def _rows(tables: Tables, name: str) -> DataFrame:
    return replay_rows(tables.read(name), tables.new_path(name), N_BATCHES)


def _lines(tables: Tables, name: str) -> DataFrame:
    return replay_lines(tables.spark, tables.text_files(name), N_BATCHES)


STREAM_EDGE_INGEST_SQL = sql.with_ctes(
    sql.WEB_EDGES,
    """SELECT least(src, dst) AS low_id, greatest(src, dst) AS high_id, count(*) AS n_lines,
        min(file_name) AS first_file
    FROM edges GROUP BY low_id, high_id""",
)


def stream_edge_ingest(spark: SparkSession, tables_path: str) -> DataFrame:
    """Incrementally ingest the web graph's files into one table of undirected edges."""
    tables = Tables(spark, tables_path)
    return edges.ingest_edges(
        _lines(tables, "edge_lines"), tables.new_path("stream")
    ).result()


STREAM_EDGE_STATE_SQL = sql.with_ctes(
    sql.EDGE_STATES,
    "SELECT low_id, high_id, present, deciding_id AS change_id, n_changes FROM states",
)


def stream_edge_state(spark: SparkSession, tables_path: str) -> DataFrame:
    """Track the latest state of each changed edge from out-of-order add and remove events."""
    tables = Tables(spark, tables_path)
    job = edges.track_edge_states(
        _rows(tables, "edge_changes"), tables.new_path("stream")
    )
    return job.result()


STREAM_DEGREE_DISTRIBUTION_SQL = sql.with_ctes(
    sql.FOLLOW_EDGES,
    sql.SIMPLE_GRAPH,
    "SELECT degree, count(*) AS n_vertices FROM degrees GROUP BY degree",
)


def stream_degree_distribution(spark: SparkSession, tables_path: str) -> DataFrame:
    """Incrementally update account degrees from the follow stream and return their histogram."""
    tables = Tables(spark, tables_path)
    job = measures.track_degrees(
        _rows(tables, "follow_events"), tables.new_path("stream")
    )
    return degree_distribution(job.result())


STREAM_TRIANGLE_COUNTS_SQL = sql.with_ctes(
    sql.FOLLOW_EDGES,
    sql.SIMPLE_GRAPH,
    sql.TRIANGLES,
    "SELECT id, n_triangles FROM clustered WHERE n_triangles > 0",
)


def stream_triangle_counts(spark: SparkSession, tables_path: str) -> DataFrame:
    """Incrementally update per-account triangle counts from the follow stream."""
    tables = Tables(spark, tables_path)
    job = measures.track_triangles(
        _rows(tables, "follow_events"), tables.new_path("stream")
    )
    return job.result()


STREAM_DAILY_GRAPH_STATS_SQL = sql.with_ctes(
    sql.FOLLOW_EDGES,
    "dated AS (SELECT *, created_at::DATE AS day FROM edges WHERE created_at IS NOT NULL)",
    "ends AS (SELECT day, unnest([src, dst]) AS id FROM dated)",
    """births AS (
        SELECT min(day) AS day FROM dated WHERE src <> dst
        GROUP BY least(src, dst), greatest(src, dst)
    )""",
    """SELECT day AS event_date, count(*) AS n_events,
        count(*) FILTER (loaded_at > created_at + INTERVAL 24 HOURS) AS n_late,
        (SELECT count(DISTINCT id) FROM ends WHERE ends.day = dated.day) AS n_active,
        (SELECT count(*) FROM births WHERE births.day = dated.day) AS n_new_edges
    FROM dated GROUP BY day""",
)


def stream_daily_graph_stats(spark: SparkSession, tables_path: str) -> DataFrame:
    """Maintain daily follow stream statistics, updating past days for late-arriving events."""
    tables = Tables(spark, tables_path)
    job = measures.track_daily_stats(
        _rows(tables, "follow_events"), tables.new_path("stream")
    )
    return job.result()


STREAM_BLOCK_ESTIMATES_SQL = sql.with_ctes(
    sql.STORED_LISTS,
    f"""SELECT last_block AS block, count(*) AS n_vertices, avg(degree) AS avg_degree,
        max(degree) AS max_degree, {sql.EXPONENT} AS power_law_exponent
    FROM (SELECT DISTINCT block AS last_block FROM lists) JOIN lists ON lists.block <= last_block
    GROUP BY last_block""",
)


def stream_block_estimates(spark: SparkSession, tables_path: str) -> DataFrame:
    """Return running degree estimates as block files arrive, to show how they converge."""
    tables = Tables(spark, tables_path)
    job = measures.track_block_estimates(
        _lines(tables, "block_lines"), tables.new_path("stream")
    )
    return job.result()
