"""Data quality checks for edge lists, adjacency chunks and block stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphgauge.functions import formats
from graphgauge.functions.formats import IN, OUT
from graphgauge.operators.adjacency import (
    adjacency_to_arcs,
    explode_entries,
    select_vertices,
)
from graphgauge.operators.neighborhood import NO_BLOCK
from graphgauge.plans.scratch import materialize, save
from graphgauge.plans.skew import HotKeys
from graphgauge.sources.adjacency import validate_lines
from graphgauge.sources.edge_list import parse_edges


def audit_edge_list(lines: DataFrame) -> DataFrame:
    """Count each file's lines by type, plus self-loops, duplicates and edges with extra fields.

    Every occurrence of a directed edge is a duplicate except the first one in the earliest file.
    """
    classified_lines = lines.select(
        "file_name",
        formats.is_blank_line().alias("blank"),
        formats.is_comment_line().alias("comment"),
        formats.is_edge_line().alias("edge"),
        formats.has_third_field().alias("extra"),
        formats.parse_edge_endpoints().alias("ends"),
    )
    line_counts = classified_lines.groupBy("file_name").agg(
        expr("count_if(blank) AS n_blank"),
        expr("count_if(comment) AS n_comments"),
        expr("count_if(edge) AS n_edges"),
        expr("count_if(NOT (blank OR comment OR edge)) AS n_malformed"),
        expr("count_if(edge AND extra) AS n_extra"),
        expr("count_if(edge AND get(ends, 0) = get(ends, 1)) AS n_loops"),
    )
    first_seen_counts = (
        parse_edges(lines)
        .groupBy("src", "dst")
        .agg(expr("min(file_name) AS file_name"))
        .groupBy("file_name")
        .agg(expr("count(1) AS n_first"))
    )
    return line_counts.join(first_seen_counts, "file_name", "left").selectExpr(
        *line_counts.columns, "n_edges - coalesce(n_first, 0) AS n_repeats"
    )


def audit_adjacency(lines: DataFrame) -> DataFrame:
    """Validate adjacency lines and return ``file_name, line_no, fault, n_cases`` for each fault.

    A line is ``malformed`` if it cannot be parsed, ``repeated`` if its vertex already has a list,
    and ``unsorted`` if its neighbours are not in ascending order. An entry is ``dangling`` if the
    neighbour has no list, and ``one_sided`` if that list has no reverse entry with the opposite
    label.
    """
    adjacency, rejected = validate_lines(lines)
    adjacency = materialize(adjacency)
    location_cols = ["file_name", "line_no"]
    rejected = rejected.selectExpr(*location_cols, "reason AS fault", "1L AS n_cases")
    unsorted = adjacency.filter("neighbors <> sort_array(neighbors)").selectExpr(
        *location_cols, "'unsorted' AS fault", "1L AS n_cases"
    )

    entries = explode_entries(adjacency).groupBy("id", "neighbor", "label").count()
    reversed_entries = entries.selectExpr(
        "neighbor AS id",
        "id AS neighbor",
        f"translate(label, '{OUT}{IN}', '{IN}{OUT}') AS label",
    )
    unmatched = save(
        entries.join(reversed_entries, ["id", "neighbor", "label"], "left_anti")
    )
    known_vertices = adjacency.selectExpr("id AS neighbor", "true AS listed")
    entry_faults = (
        HotKeys.of(unmatched.rows, "neighbor", n_rows=unmatched.n_rows)
        .join(unmatched.rows, known_vertices, "neighbor", "left")
        .groupBy("id", expr("if(listed, 'one_sided', 'dangling') AS fault"))
        .agg(expr("sum(count) AS n_cases"))
        .join(adjacency, "id")
        .select(*location_cols, "fault", "n_cases")
    )
    return rejected.unionByName(unsorted).unionByName(entry_faults)


def index_status(adjacency: DataFrame, index: DataFrame) -> DataFrame:
    """Reconcile the index with the stored lists, returning ``id, block, n_claims, status``.

    The result has one row for every id that has a list or an index entry.
    """
    status_sql = """CASE
        WHEN block IS NULL THEN 'orphan'
        WHEN n_claims = 0 THEN 'missing'
        WHEN first_claim <> block OR last_claim <> block THEN 'misplaced'
        WHEN n_claims > 1 THEN 'repeated'
        ELSE 'ok'
    END AS status"""
    return (
        select_vertices(adjacency)
        .select("id", "block")
        .unionByName(index.selectExpr("id", "block AS claim"), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            expr("max(block) AS block"),
            expr("count(claim) AS n_claims"),
            expr("min(claim) AS first_claim"),
            expr("max(claim) AS last_claim"),
        )
        .selectExpr("id", "block", "n_claims", status_sql)
    )


def block_link_matrix(adjacency: DataFrame) -> DataFrame:
    """Count the entries and distinct neighbours for each ``block, neighbor_block`` pair.

    Entries are pre-aggregated by block and neighbour, so a hub adds only one row per block to the
    join.
    """
    neighbor_blocks = select_vertices(adjacency).selectExpr(
        "id AS neighbor", "block AS neighbor_block"
    )
    return (
        adjacency_to_arcs(adjacency, "block")
        .groupBy("block", "neighbor")
        .count()
        .join(neighbor_blocks, "neighbor", "left")
        .fillna(NO_BLOCK, ["neighbor_block"])
        .groupBy("block", "neighbor_block")
        .agg(expr("sum(count) AS n_entries"), expr("count(1) AS n_neighbors"))
    )
