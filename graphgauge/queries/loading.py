"""Queries that load, audit and convert edge lists and adjacency files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphgauge.jobs.prepare import import_adjacency, import_edges
from graphgauge.operators import adjacency, audit, graph
from graphgauge.plans.scratch import materialize
from graphgauge.queries import sql
from graphgauge.queries.tables import Tables
from graphgauge.sources.adjacency import validate_lines
from graphgauge.sources.edge_list import write_edge_list

READ_EDGE_LIST_SQL = sql.with_ctes(
    sql.WEB_EDGES, "SELECT file_name, line_no, src, dst FROM edges"
)


def read_edge_list(spark: SparkSession, tables_path: str) -> DataFrame:
    """Load the web graph's raw lines into a typed table, quarantining malformed lines."""
    tables = Tables(spark, tables_path)
    return import_edges(tables.read("edge_lines"), tables.new_path("edges"))


EDGE_LIST_AUDIT_SQL = sql.with_ctes(
    sql.WEB_EDGES,
    """kinds AS (
        SELECT *, src IS NOT NULL AND dst IS NOT NULL AS edge,
            row_number() OVER (PARTITION BY src, dst ORDER BY file_name, line_no) AS occurrence
        FROM split_lines
    )""",
    """SELECT file_name,
        count(*) FILTER (len(fields) = 0) AS n_blank,
        count(*) FILTER (fields[1] LIKE '#%') AS n_comments,
        count(*) FILTER (edge) AS n_edges,
        count(*) - n_blank - n_comments - n_edges AS n_malformed,
        count(*) FILTER (edge AND len(fields) > 2) AS n_extra,
        count(*) FILTER (src = dst) AS n_loops,
        count(*) FILTER (edge AND occurrence > 1) AS n_repeats
    FROM kinds GROUP BY file_name""",
)


def edge_list_audit(spark: SparkSession, tables_path: str) -> DataFrame:
    """Count each edge-list file's lines by category, as a data quality check before ingestion."""
    return audit.audit_edge_list(Tables(spark, tables_path).read("edge_lines"))


READ_ADJACENCY_SQL = sql.with_ctes(
    sql.CHUNK_LISTS,
    """SELECT id, coalesce(entry_no, 0)::INTEGER AS entry_no, neighbor, label AS direction,
        file_name
    FROM lists LEFT JOIN entries USING (id)""",
)


def read_adjacency(spark: SparkSession, tables_path: str) -> DataFrame:
    """Load the citation graph's chunk files into a typed table and return one row per entry.

    Entries are numbered from 1 in source order. An empty adjacency list yields a single row
    with ``entry_no`` 0.
    """
    tables = Tables(spark, tables_path)
    adjacency_df = import_adjacency(
        tables.read("adjacency_lines"), tables.new_path("lists")
    )
    return adjacency.explode_entries(
        adjacency_df, "file_name", keep_empty=True
    ).selectExpr(
        "id",
        "int(coalesce(position + 1, 0)) AS entry_no",
        "neighbor",
        "label AS direction",
        "file_name",
    )


ADJACENCY_AUDIT_SQL = sql.with_ctes(
    sql.CHUNK_LISTS,
    """list_faults AS (
        SELECT DISTINCT id, 'unsorted' AS fault FROM entries
        QUALIFY neighbor < lag(neighbor) OVER (PARTITION BY id ORDER BY entry_no)
        UNION ALL
        SELECT id, if(neighbor IN (SELECT id FROM lists), 'one_sided', 'dangling')
        FROM entries
        WHERE NOT EXISTS (
            SELECT * FROM entries back
            WHERE back.id = entries.neighbor AND back.neighbor = entries.id
                AND concat(entries.label, back.label) IN ('oi', 'io', 'uu')
        )
    )""",
    """SELECT file_name, line_no, fault, count(*) AS n_cases
    FROM list_faults JOIN lists USING (id) GROUP BY ALL
    UNION ALL SELECT file_name, line_no, 'repeated', 1
    FROM valid_lines ANTI JOIN lists USING (file_name, line_no)
    UNION ALL SELECT file_name, line_no, 'malformed', 1
    FROM adjacency_lines ANTI JOIN valid_lines USING (file_name, line_no)""",
)


def adjacency_audit(spark: SparkSession, tables_path: str) -> DataFrame:
    """Find the adjacency lines that would break or bias the estimators."""
    return audit.audit_adjacency(Tables(spark, tables_path).read("adjacency_lines"))


ADJACENCY_TO_EDGE_LIST_SQL = sql.with_ctes(
    sql.CHUNK_LISTS,
    """SELECT if(label = 'i', neighbor, id) AS src, if(label = 'i', id, neighbor) AS dst,
        count(*) FILTER (label <> 'i') AS n_at_source, count(*) FILTER (label = 'i') AS n_at_target,
        greatest(n_at_source, n_at_target) AS copies
    FROM entries GROUP BY src, dst""",
)


def adjacency_to_edge_list(spark: SparkSession, tables_path: str) -> DataFrame:
    """Export the citation graph as edge-list files, including edges listed by only one endpoint."""
    tables = Tables(spark, tables_path)
    adjacency_df = validate_lines(tables.read("adjacency_lines")).lists
    edges = materialize(adjacency.reconstruct_edges(adjacency_df))
    write_edge_list(edges, tables.new_path("edge_list"))
    return edges


ADJACENCY_TO_ARCS_SQL = sql.with_ctes(
    sql.STORED_LISTS, "SELECT block, id, neighbor FROM lists JOIN entries USING (id)"
)


def adjacency_to_arcs(spark: SparkSession, tables_path: str) -> DataFrame:
    """Explode the store's adjacency lists into one row per entry."""
    return adjacency.adjacency_to_arcs(
        Tables(spark, tables_path).stored_lists(), "block"
    )


CANONICAL_EDGES_SQL = sql.with_ctes(
    sql.FOLLOW_EDGES,
    """SELECT least(src, dst) AS low_id, greatest(src, dst) AS high_id, count(*) AS n_events,
        count(DISTINCT src) = 2 AS mutual
    FROM edges GROUP BY low_id, high_id""",
)


def canonical_edges(spark: SparkSession, tables_path: str) -> DataFrame:
    """Aggregate follow events into undirected edges with an event count and a mutual flag."""
    pairs = graph.canonical_edges(Tables(spark, tables_path).follow_edges())
    return pairs.selectExpr("low_id", "high_id", "copies AS n_events", "mutual")


EDGE_VERTICES_SQL = sql.with_ctes(
    sql.WEB_EDGES, "SELECT src AS id FROM edges UNION SELECT dst FROM edges"
)


def edge_vertices(spark: SparkSession, tables_path: str) -> DataFrame:
    """Return the web graph's distinct vertices, which are only recorded as edge endpoints."""
    return graph.edge_vertices(Tables(spark, tables_path).web_edges())
