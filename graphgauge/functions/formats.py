"""Column expressions for validating, parsing and writing the text formats.

* Edge line: ``source target``, separated by spaces or tabs. Extra fields are ignored, and a
  line whose first field starts with ``#`` is a comment.
* Adjacency line: ``id:`` followed by comma-separated ``neighbour_label`` entries, e.g.
  ``5:2_o,9_i``.
* Index line: a single vertex id.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    format_string,
    lit,
    raise_error,
    regexp_replace,
)

# Edge direction labels for adjacency entries: outgoing, incoming or undirected.
OUT = "o"
IN = "i"
UNDIRECTED = "u"

# File name template for a chunk or block number.
PART_FILE_FORMAT = "part-%05d"

_MAX_ID = 2**63 - 1
_MAX_BLOCK = 2**31 - 1
# Stripping these matches from a file name leaves its number. The first alternative matches the
# job UUID that Spark appends after the part number.
_FILE_NUMBER_STRIP_PATTERN = "-[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}.*|[^0-9]"
_INVALID_BLOCK_MESSAGE = " does not name a block"


def _bounded_int_pattern(max_value: int) -> str:
    """Build a regex for decimal integers from 0 to ``max_value``, allowing leading zeros."""
    digits = str(max_value)
    shorter_pattern = f"[0-9]{{0,{len(digits) - 1}}}+(?![0-9])"
    same_length_patterns = [
        f"{digits[:i]}[0-{int(digit) - 1}][0-9]{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    ]
    return (
        f"(?=[0-9])0*+(?:{'|'.join([shorter_pattern, *same_length_patterns, digits])})"
    )


def _id_pattern(signs: str) -> str:
    return f"(?:[{signs}]?{_bounded_int_pattern(_MAX_ID)}|-0*+{_MAX_ID + 1})"


_ID_PATTERN = _id_pattern("-")
_SIGNED_ID_PATTERN = _id_pattern("+-")
_LABEL_PATTERN = f"[{OUT}{IN}{UNDIRECTED}]"

_EDGE_LINE_PATTERN = (
    rf"\A[ \t]*+{_SIGNED_ID_PATTERN}[ \t]++{_SIGNED_ID_PATTERN}(?:[ \t]|\z)"
)
# The possessive quantifier stops the regex engine recursing once per entry on high-degree vertices.
_ADJACENCY_LINE_PATTERN = rf"\A{_ID_PATTERN}:(?:{_ID_PATTERN}_{_LABEL_PATTERN}(?:,{_ID_PATTERN}_{_LABEL_PATTERN})*+)?\z"
_INDEX_LINE_PATTERN = rf"\A{_ID_PATTERN}\z"


def is_edge_line(line: str = "line") -> Column:
    """Check whether the first two fields are 64-bit integers."""
    return col(line).rlike(_EDGE_LINE_PATTERN)


def is_blank_line(line: str = "line") -> Column:
    return col(line).rlike(r"\A[ \t]*+\z")


def is_comment_line(line: str = "line") -> Column:
    return col(line).rlike(r"\A[ \t]*+#")


def is_malformed_edge_line(line: str = "line") -> Column:
    """Check whether the line is not an edge, a comment or blank."""
    return ~(is_edge_line(line) | is_comment_line(line) | is_blank_line(line))


def _split_fields_sql(line: str) -> str:
    return f"array_remove(split(replace({line}, '\t', ' '), ' '), '')"


def has_third_field(line: str = "line") -> Column:
    return expr(f"size({_split_fields_sql(line)}) > 2")


def parse_edge_endpoints(line: str = "line") -> Column:
    """Parse the first two fields of an edge line into an array of vertex ids."""
    return expr(f"try_cast(slice({_split_fields_sql(line)}, 1, 2) AS array<bigint>)")


def is_adjacency_line(line: str = "line") -> Column:
    """Check whether the whole line is one adjacency list whose ids all fit in 64 bits."""
    return col(line).rlike(_ADJACENCY_LINE_PATTERN)


def parse_adjacency_line(line: str = "line") -> dict[str, Column]:
    """Parse an adjacency line into the columns of an adjacency table.

    Each column is derived from the text independently, so a job that only needs degrees does not
    build any arrays.
    """
    ids_expr = f"substring_index({line}, ':', -1)"
    for label in (OUT, IN, UNDIRECTED):
        ids_expr = f"replace({ids_expr}, '_{label}')"
    return {
        "id": expr(f"try_cast(substring_index({line}, ':', 1) AS bigint)"),
        "degree": expr(
            f"bigint(octet_length({line}) - octet_length(replace({line}, '_')))"
        ),
        "start": expr("0L"),
        "neighbors": expr(
            f"try_cast(array_remove(split({ids_expr}, ','), '') AS array<bigint>)"
        ),
        "labels": expr(f"regexp_extract_all({line}, '{_LABEL_PATTERN}', 0)"),
    }


def format_entries(neighbors: str = "neighbors", labels: str = "labels") -> Column:
    """Format neighbours and labels as the comma-separated entries of an adjacency line."""
    return expr(
        f"array_join(zip_with({neighbors}, {labels}, (n, l) -> concat(n, '_', l)), ',')"
    )


def is_index_line(line: str = "line") -> Column:
    return col(line).rlike(_INDEX_LINE_PATTERN)


def file_number(file_name: str = "file_name") -> Column:
    """Extract the block or chunk number from a file name, or null if it has none."""
    return regexp_replace(file_name, _FILE_NUMBER_STRIP_PATTERN, "").try_cast("int")


def block_number(file_name: str = "file_name") -> Column:
    """Like ``file_number``, but fail the job if the name has no number."""
    error_expr = raise_error(concat(col(file_name), lit(_INVALID_BLOCK_MESSAGE)))
    return coalesce(file_number(file_name), error_expr)


def parse_block_number(file_name: str) -> int:
    """Driver-side equivalent of ``block_number``, for names from a directory listing."""
    digits = re.sub(_FILE_NUMBER_STRIP_PATTERN, "", file_name)
    if not digits or int(digits) > _MAX_BLOCK:
        raise ValueError(file_name + _INVALID_BLOCK_MESSAGE)
    return int(digits)


def part_file_name(number: str) -> Column:
    """Return the part file name for a block or chunk number."""
    return format_string(PART_FILE_FORMAT, number)
