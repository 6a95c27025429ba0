"""Tests for text format parsers and line readers. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from graphgauge.functions.hashing import local_seeded_digest, seeded_digest, seeded_hash
from graphgauge.sources import text
from graphgauge.sources.adjacency import parse_lists
from graphgauge.sources.edge_list import load_edge_list, malformed_lines, parse_edges
from graphgauge.sources.literals import literal_table
from graphgauge.sources.schemas import NUMBERED_LINES
from tests.awkward import LARGEST_ID, NON_EDGE_LINES, NON_LIST_LINES, SMALLEST_ID
from tests.comparing import assert_rows
from tests.plain import write_files


def _lines(spark, lines):
    return literal_table(spark, enumerate(lines), "line_no int, line string")


def _parse_vertex_id(field):
    is_valid = (
        re.fullmatch("[+-]?[0-9]+", field) and SMALLEST_ID <= int(field) <= LARGEST_ID
    )
    return int(field) if is_valid else None


def _assert_parsed_like_python(spark, lines):
    parsed_lines = [
        [*map(_parse_vertex_id, re.findall("[^ \t]+", line)), None, None]
        for line in lines
    ]
    expected = [
        (line_no, *ids[:2])
        for line_no, ids in enumerate(parsed_lines)
        if None not in ids[:2]
    ]
    assert_rows(parse_edges(_lines(spark, lines)), expected)


def test_accepts_ids_only_within_int64_range(spark):
    offsets = [sign * 10**power for power in range(20) for sign in (-1, 0, 1)]
    candidate_ids = [
        limit + offset for limit in (LARGEST_ID, SMALLEST_ID) for offset in offsets
    ]
    lines = [
        f"{n:{format_spec}} 1"
        for n in candidate_ids
        for format_spec in ("", "+", "030")
    ]
    _assert_parsed_like_python(spark, lines)
    adjacency_df = parse_lists(_lines(spark, [f"1:{n}_u" for n in candidate_ids]))
    assert_rows(
        adjacency_df.selectExpr("neighbors[0]"),
        [(n,) for n in candidate_ids if _parse_vertex_id(str(n))],
    )


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text("0019+- \t#.x ", max_size=7), min_size=100, max_size=200))
def test_edge_parsing_matches_python_reference(spark, lines):
    _assert_parsed_like_python(spark, lines)


def test_blank_and_comment_lines_are_not_malformed(spark):
    lines_df = _lines(spark, NON_EDGE_LINES)
    assert parse_edges(lines_df).isEmpty()
    assert sorted(row.line for row in malformed_lines(lines_df).collect()) == sorted(
        NON_EDGE_LINES[4:]
    )


def test_parses_only_valid_adjacency_lines(spark):
    adjacency_df = parse_lists(
        _lines(spark, [*NON_LIST_LINES, "7:", "-05:2_o,009_i,-0_u"])
    )
    assert_rows(
        adjacency_df.select("id", "degree", "neighbors", "labels"),
        [(7, 0, [], []), (-5, 3, [2, 9, 0], ["o", "i", "u"])],
    )


def test_parses_high_degree_vertex_line_without_truncation(spark):
    line_expr = "concat('0:', array_join(sequence(1, 300000), '_u,'), '_u')"
    lines_df = spark.sql(
        f"SELECT explode(array({line_expr}, concat({line_expr}, ','))) AS line"
    )
    result_df = parse_lists(lines_df).selectExpr(
        "degree", "array_max(neighbors)", "size(labels)"
    )
    assert_rows(result_df, [(300000, 300000, 300000)])


def test_seeded_hashes_match_python_reference(spark):
    hash_cols = seeded_digest("block", 7, "id"), seeded_hash("assign", 42, "id")
    result_df = spark.range(1, 2).select(*hash_cols)
    assert_rows(result_df, [(local_seeded_digest("block", 7, 1), 362619864271467773)])


@pytest.mark.parametrize("split_bytes", ["128m", "300"])
def test_line_numbers_do_not_depend_on_splits(spark, tmp_path, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    lines = [f"{line_no} 0" if line_no % 40 else "broken" for line_no in range(1, 201)]
    input_dir = write_files(
        tmp_path, {"a b+%.txt": "\n".join(lines), "empty": "", "_SUCCESS": "x"}
    )
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"\r\nbroken\r\n"))
    expected = [("a b+%.txt", line_no, line) for line_no, line in enumerate(lines, 1)]
    expected += [("packed.gz", 1, ""), ("packed.gz", 2, "broken")]
    assert_rows(text.read_numbered_lines(session, input_dir), expected)
    assert_rows(
        load_edge_list(session, input_dir)[1], [r for r in expected if r[2] == "broken"]
    )


def test_restored_text_files_round_trip(strained, tmp_path):
    rows = [
        (name, line_no, f"line {line_no}")
        for name in ("x=1/2", "_hidden?")
        for line_no in range(1, 90)
    ]
    lines_df = literal_table(strained, rows, NUMBERED_LINES).orderBy(F.hash("line"))
    text.restore_text_files(lines_df, str(tmp_path / "files"))
    assert_rows(text.read_numbered_lines(strained, str(tmp_path / "files")), rows)
