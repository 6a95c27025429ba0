"""Small versions of all input tables, designed to cover edge cases.

All data is synthetic, including the deliberately malformed lines.
"""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from graphgauge.queries.tables import SCHEMAS

SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1
HUB = 0
# Dangling reference: a neighbour of many vertices that has no adjacency list of its own.
MISSING_ID = 777_777
IDS = [
    HUB,
    SMALLEST_ID,
    LARGEST_ID,
    LARGEST_ID - 1,
    2**53,
    2**53 + 1,
    -1,
    *range(1, 160),
]
N_BLOCKS = 20

NON_EDGE_LINES = [
    "",
    " \t ",
    "# 1 2",
    "  #x",
    "1",
    "1,2",
    "1.0 2",
    "1 2x",
    "1e3 2",
    "1\u00a02",
    "1 2\u0085",
    "1 2\u2028",
    "\u0661 2",
    "+-1 2",
    "- 1 2",
    "1 #2",
    f"{LARGEST_ID + 1} 1",
    f"1 {SMALLEST_ID - 1}",
    f"+{LARGEST_ID + 1} 1",
]
NON_LIST_LINES = [
    "",
    "# note",
    "900",
    ":1_u",
    "901:1_U",
    "902:1_u,",
    "903:,1_u",
    "904: 1_u",
    "905:1_",
    "906:1_u,2",
    "+907:1_u",
    "908:+1_u",
    "909:1_u\u0085",
    f"910:{LARGEST_ID + 1}_u",
    f"{SMALLEST_ID - 1}:1_u",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        columns = {
            column: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (column, dtype) in enumerate(map(str.split, schema.split(",")))
        }
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def empty_tables() -> dict[str, list[tuple]]:
    """Return only the file listing of a store whose blocks are all empty."""
    return {
        "block_files": [
            ("_SUCCESS",),
            *((_block_file(block),) for block in range(N_BLOCKS)),
        ]
    }


def edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    stored_edges = _edges(rng, 330)
    block_lines, index_lines = _store(rng, stored_edges)
    tables = {
        **empty_tables(),
        "follow_events": _events(rng),
        "edge_lines": _edge_lines(rng),
        "road_edges": _roads(rng),
        "adjacency_lines": _adjacency_lines(rng),
        "block_lines": block_lines,
        "index_lines": index_lines,
        "edge_changes": _changes(rng, stored_edges),
        "vertex_requests": [
            (rng.randrange(40), _random_lookup_id(rng)) for _ in range(200)
        ],
        "vertex_pairs": [
            (
                pair_id,
                _random_lookup_id(rng),
                _random_lookup_id(rng),
                rng.choice([True, False, None]),
            )
            for pair_id in range(-20, 280)
        ],
        "lineitem": _order_lines(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _block_file(block: int) -> str:
    return f"part-{block:05d}"


def _maybe_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.04 else value


def _random_lookup_id(rng: random.Random) -> int | None:
    return rng.choice(
        [HUB, HUB, HUB, MISSING_ID, 123_456, None, *rng.choices(IDS, k=8)]
    )


def _edges(rng: random.Random, n: int) -> list[tuple[int, int]]:
    """Generate edges with a hub, clusters, self-loops, duplicates and a disconnected triangle."""
    edges = [(rng.choice(IDS[:90]), HUB) for _ in range(n // 4)] + [(3, 4)] * 40
    for _ in range(n):
        i = rng.randrange(len(IDS))
        edges.append((IDS[i], IDS[(i + rng.randint(-4, 4)) % len(IDS)]))
    return [*edges, (500, 501), (501, 502), (502, 500), (600, 600)]


def _events(rng: random.Random) -> list[tuple]:
    rows = []
    for event_id, (src, dst) in enumerate(
        _edges(rng, 600) + [(5, HUB), (HUB, 5)] * 1100
    ):
        created_at = datetime(2024, 1, 25) + timedelta(hours=12 * rng.randrange(150))
        loaded_at = created_at + timedelta(
            hours=24, microseconds=rng.choice([-1, 0, 1, 10**12])
        )
        rows.append(
            (
                event_id,
                *(_maybe_null(rng, value) for value in (src, dst, created_at)),
                loaded_at,
            )
        )
    return rows + rng.choices(rows, k=60) + [rows[0]] * 40


def _roads(rng: random.Random) -> list[tuple]:
    long_path = [(vertex, vertex + 1) for vertex in range(1000, 1120)]
    return [*_edges(rng, 120), *long_path, (None, 1), (2, None), (None, None)]


def _numbered_lines(
    rng: random.Random, lines: list[str], files: list[str]
) -> list[tuple]:
    rng.shuffle(lines)
    by_file = defaultdict(list)
    for line in lines:
        by_file[rng.choice(files)].append(line)
    return [
        (name, *numbered)
        for name, file_lines in by_file.items()
        for numbered in enumerate(file_lines, 1)
    ]


def _edge_lines(rng: random.Random) -> list[tuple]:
    templates = [
        "{} {}",
        "{}\t{}",
        "  {} \t {} ",
        "{:+} {:025}",
        "{} {} 0.5 été",
        "{} {} #",
    ]
    lines = [rng.choice(templates).format(*edge) for edge in _edges(rng, 500)]
    return _numbered_lines(
        rng, lines + NON_EDGE_LINES, ["big.txt", "big.txt", "a b+c%.txt", "é=1", "7"]
    )


def _list_lines(
    rng: random.Random, edges: list[tuple[int, int]], labels: str
) -> list[str]:
    """Generate adjacency lines, some of them truncated, unsorted, zero-padded, empty or missing."""
    adjacency = defaultdict(list)
    for src, dst in edges + [(rng.choice(IDS), MISSING_ID) for _ in range(30)]:
        adjacency[src].append((dst, labels[0]))
        adjacency[dst].append((src, labels[1]))
    lines = []
    for vertex, entries in adjacency.items():
        entries.sort()
        corruption_type = rng.randrange(20) if vertex != HUB else None
        if corruption_type == 0 or vertex == MISSING_ID:
            continue
        if corruption_type == 1:
            entries = entries[: len(entries) // 2]
        if corruption_type == 2:
            entries = []
        if corruption_type in (3, 4):
            entries = [
                (neighbor, rng.choice("oiu")) for neighbor, _ in reversed(entries)
            ]
        width = "022" if corruption_type == 5 else ""
        text = ",".join(f"{neighbor:{width}}_{label}" for neighbor, label in entries)
        lines.append(f"{vertex:{width}}:{text}")
    return lines


def _adjacency_lines(rng: random.Random) -> list[tuple]:
    lines = _list_lines(rng, _edges(rng, 400), "oi")
    extra_lines = [*rng.choices(lines, k=10), "5:5_u", "005:6_o", "700:700_u"]
    return _numbered_lines(
        rng,
        lines + extra_lines + NON_LIST_LINES,
        ["part-00000"] * 3 + ["part-00001", "x y"],
    )


def _store(
    rng: random.Random, edges: list[tuple[int, int]]
) -> tuple[list[tuple], list[tuple]]:
    """Generate blocks with skewed sizes, some of them empty, and a stale index."""
    non_empty_blocks = [block for block in range(N_BLOCKS) if block % 7 != 5]
    weighted_files = [
        _block_file(block) for block in non_empty_blocks for _ in range(block)
    ]
    weighted_files += [_block_file(8)] * 80
    lines = [
        (rng.choice(weighted_files), line)
        for line in _list_lines(rng, edges, "uu") + NON_LIST_LINES
    ]
    index = [(name, line.partition(":")[0]) for name, line in lines[5:]]
    stale_ids = [*rng.choices(IDS, k=15), MISSING_ID, " 1"]
    stale_entries = [(rng.choice(weighted_files), str(vertex)) for vertex in stale_ids]
    return lines, index + index[:5] + stale_entries


def _changes(rng: random.Random, stored_edges: list[tuple[int, int]]) -> list[tuple]:
    pairs = (
        rng.choices(stored_edges, k=60)
        + _edges(rng, 40)
        + [(800, 801), (800, 800), (MISSING_ID, 2)] * 4
    )
    rows = []
    for change_id, pair in enumerate(pairs):
        op = rng.choice(["add", "remove", "ADD", " Remove ", "add", "touch", "\tadd"])
        values = (*rng.sample(pair, 2), op, datetime(2025, 1, rng.randint(1, 3)))
        rows.append((change_id, *(_maybe_null(rng, value) for value in values)))
    return [
        *rows,
        *rng.choices(rows, k=20),
        (-1, 600, 600, "remove", datetime(2025, 1, 9)),
    ]


def _order_lines(rng: random.Random) -> list[tuple]:
    """Generate line items for many small orders and three large orders with overlapping parts."""
    small_orders = [
        (
            rng.randrange(150),
            _maybe_null(rng, rng.randrange(330)),
            rng.choice([40, 41, 50, None]),
        )
        for _ in range(900)
    ]
    large_orders = [
        (1000 + start, start + offset, 45)
        for start in (0, 50, 100)
        for offset in range(70)
    ]
    return small_orders + large_orders + small_orders[:30]
