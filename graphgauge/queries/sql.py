"""Common table expressions (CTEs) used to build the DuckDB reference SQL for the queries.

Each definition is written as simply as possible, ignoring performance and skew, so that it
validates the Spark plans independently instead of mirroring them.
"""


def with_ctes(*parts: str) -> str:
    """Build a statement from CTEs followed by a final ``SELECT``."""
    return f"WITH RECURSIVE {','.join(parts[:-1])}\n{parts[-1]}"


# Each of the next three defines edges(src, dst).
FOLLOW_EDGES = """
edges AS (
    SELECT DISTINCT * FROM follow_events WHERE src IS NOT NULL AND dst IS NOT NULL
)"""

ROAD_EDGES = """
edges AS (SELECT src, dst FROM road_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"""

WEB_EDGES = r"""
split_lines AS (
    SELECT file_name, line_no, regexp_extract_all(line, '[^ \t]+') AS fields,
        if(regexp_full_match(fields[1], '[+-]?[0-9]+'), TRY_CAST(fields[1] AS BIGINT), NULL) AS src,
        if(regexp_full_match(fields[2], '[+-]?[0-9]+'), TRY_CAST(fields[2] AS BIGINT), NULL) AS dst
    FROM edge_lines
),
edges AS (SELECT * FROM split_lines WHERE src IS NOT NULL AND dst IS NOT NULL)"""

# Requires edges. Defines degrees(id, degree), counting duplicates and both self-loop endpoints.
END_DEGREES = """
degrees AS (
    SELECT id, count(*) AS degree FROM (SELECT unnest([src, dst]) AS id FROM edges) GROUP BY id
)"""

# Requires edges. Defines the simple graph as arcs(id, neighbor) and degrees(id, degree).
SIMPLE_GRAPH = """
arcs AS (
    SELECT src AS id, dst AS neighbor FROM edges WHERE src <> dst
    UNION SELECT dst, src FROM edges WHERE src <> dst
),
degrees AS (SELECT id, count(*) AS degree FROM arcs GROUP BY id)"""

# Requires SIMPLE_GRAPH. Defines triangles(a, b, c), clustered(id, degree, n_triangles, coefficient).
TRIANGLES = """
upward AS (SELECT * FROM arcs WHERE id < neighbor),
triangles AS (
    SELECT ab.id AS a, ab.neighbor AS b, bc.neighbor AS c
    FROM upward ab
    JOIN upward bc ON bc.id = ab.neighbor
    JOIN upward ac ON ac.id = ab.id AND ac.neighbor = bc.neighbor
),
clustered AS (
    SELECT id, degree, count(corner) AS n_triangles,
        if(degree < 2, 0, 2 * n_triangles / (degree * (degree - 1))) AS coefficient
    FROM degrees LEFT JOIN (SELECT unnest([a, b, c]) AS corner FROM triangles) ON corner = id
    GROUP BY id, degree
)"""

# Global clustering coefficient, as an aggregate expression over clustered.
GLOBAL_CLUSTERING = (
    "coalesce(2 * sum(n_triangles) / nullif(sum(degree * (degree - 1)), 0), 0)"
)

# Power-law exponent, as an aggregate expression over rows with a degree column.
EXPONENT = """if(
    count(DISTINCT nullif(degree, 0)) > 1,
    1 + 1 / (avg(ln(nullif(degree, 0))) - ln(min(nullif(degree, 0)))),
    NULL
)"""

# Requires SIMPLE_GRAPH. Defines components(id, component).
COMPONENTS = """
components(id, component) USING KEY (id) AS (
    SELECT id, id FROM degrees
    UNION ALL
    SELECT arcs.neighbor, min(moved.component)
    FROM components moved
    JOIN arcs USING (id)
    JOIN recurring.components known ON known.id = arcs.neighbor
    WHERE moved.component < known.component
    GROUP BY arcs.neighbor
)"""


def distances(max_hops: int | None = None) -> str:
    """Return the CTE distances(source, id, hops). Requires arcs and sources(id)."""
    return f"""
distances(source, id, hops) USING KEY (source, id) AS (
    SELECT id, id, 0 FROM sources
    UNION ALL
    SELECT DISTINCT front.source, arcs.neighbor, front.hops + 1
    FROM distances front
    JOIN arcs USING (id)
    ANTI JOIN recurring.distances seen ON seen.source = front.source AND seen.id = arcs.neighbor
    WHERE {"true" if max_hops is None else f"front.hops < {max_hops}"}
)"""


def _valid_lines(table: str) -> str:
    return f"""
valid_lines AS (
    SELECT *, TRY_CAST(split_part(line, ':', 1) AS BIGINT) AS id,
        regexp_extract_all(line, '-?[0-9]+_[oiu]') AS items, len(items) AS degree
    FROM {table}
    WHERE regexp_full_match(line, '-?[0-9]+:(-?[0-9]+_[oiu](,-?[0-9]+_[oiu])*)?')
        AND list_bool_and(
            [TRY_CAST(n AS BIGINT) IS NOT NULL FOR n IN regexp_extract_all(line, '-?[0-9]+')]
        )
)"""


_ENTRIES = """
entries AS (
    SELECT id, entry_no, split_part(item, '_', 1)::BIGINT AS neighbor, item[-1] AS label
    FROM (SELECT id, unnest(items) AS item, generate_subscripts(items, 1) AS entry_no FROM lists)
)"""

BLOCK_NUMBER = "regexp_replace(file_name, '[^0-9]', '', 'g')::INTEGER"

# The next two define lists(id, degree, line, ...) and entries(id, entry_no, neighbor, label).
CHUNK_LISTS = f"""{_valid_lines("adjacency_lines")},
lists AS (
    SELECT * FROM valid_lines
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name, line_no) = 1
),{_ENTRIES}"""

STORED_LISTS = f"""{_valid_lines("block_lines")},
lists AS (SELECT *, {BLOCK_NUMBER} AS block FROM valid_lines),{_ENTRIES}"""

# Requires entries. Defines edges(src, dst).
LISTED_EDGES = """
edges AS (SELECT id AS src, neighbor AS dst FROM entries)"""

BLOCKS = f"""
blocks AS (SELECT {BLOCK_NUMBER} AS block FROM block_files WHERE file_name <> '_SUCCESS')"""

INDEX_ENTRIES = f"""
claims AS (
    SELECT TRY_CAST(line AS BIGINT) AS id, {BLOCK_NUMBER} AS block
    FROM index_lines
    WHERE regexp_full_match(line, '-?[0-9]+') AND id IS NOT NULL
)"""


def sampled_blocks(ratios: tuple[float, ...], seeds: str = "[42]") -> str:
    """Return the CTEs ratios(ratio, n_blocks) and sampled(ratio, seed, block). Requires blocks."""
    return f"""
ratios AS (
    SELECT ratio, floor(ratio * (SELECT count(*) FROM blocks))::INTEGER AS n_blocks
    FROM unnest({list(ratios)}::DOUBLE[]) AS given(ratio)
),
sampled AS (
    SELECT ratio, seed, block
    FROM ratios, unnest({seeds}) AS given(seed), blocks
    QUALIFY n_blocks >= row_number() OVER (
        PARTITION BY ratio, seed ORDER BY md5(concat('block:', seed, ':', block))
    )
)"""


def sampled_store(ratio: float) -> str:
    """Return CTEs for the stored adjacency lists and core, the subset in the sampled blocks."""
    return f"""{STORED_LISTS},{BLOCKS},{sampled_blocks((ratio,))},
core AS (SELECT * FROM lists SEMI JOIN sampled USING (block))"""


WHOLE_STORE = f"""{STORED_LISTS},
core AS (SELECT * FROM lists)"""

# Requires core. Defines counters(id, block, n_neighbors, n_closed, coefficient).
CORE_TRIANGLE_COUNTS = """
listed AS (SELECT DISTINCT id, neighbor FROM entries WHERE id <> neighbor),
closed AS (
    SELECT one.id
    FROM listed one
    JOIN listed link ON link.id = one.neighbor
    JOIN listed other ON other.id = one.id AND other.neighbor = link.neighbor
),
counters AS (
    SELECT *, if(n_neighbors < 2, 0, n_closed / (n_neighbors * (n_neighbors - 1))) AS coefficient
    FROM (
        SELECT id, block,
            (SELECT count(*) FROM listed WHERE listed.id = core.id) AS n_neighbors,
            (SELECT count(*) FROM closed WHERE closed.id = core.id) AS n_closed
        FROM core
    )
)"""

# Requires lists and core. Defines cells(id, entry_no, neighbor, x, y) for all entries, and draws,
# which samples one entry per core vertex.
EDGE_SAMPLES = """
cells AS (
    SELECT entries.*, least(own.degree, coalesce(far.degree, 0)) AS x,
        greatest(own.degree, coalesce(far.degree, 0)) AS y
    FROM entries JOIN lists own USING (id) LEFT JOIN lists far ON far.id = neighbor
),
draws AS (
    SELECT cells.*, block, degree,
        (SELECT count(*) FROM core) / (SELECT count(*) FROM lists) / degree AS probability
    FROM core JOIN cells USING (id)
    WHERE entry_no - 1
        = concat('0x', left(md5(concat('edge:42:', id)), 15))::BIGINT % nullif(degree, 0)
)"""

# Requires core. Defines, per block, boundary(block, id, n_core_neighbors) and its internal edges.
BOUNDARY = """
boundary AS (
    SELECT core.block, neighbor AS id, count(DISTINCT core.id) AS n_core_neighbors
    FROM core JOIN entries USING (id)
    ANTI JOIN core own ON own.id = neighbor AND own.block = core.block
    GROUP BY core.block, neighbor
),
core_entries AS (
    SELECT block, entries.id, list(neighbor) AS targets
    FROM entries JOIN core ON core.id = neighbor
    GROUP BY block, entries.id
),
boundary_entries AS MATERIALIZED (SELECT block, id, neighbor FROM boundary JOIN entries USING (id)),
boundary_edges AS (
    SELECT DISTINCT one.block, least(one.id, other.id) AS low_id,
        greatest(one.id, other.id) AS high_id,
        coalesce(len(ours.targets) = 1 AND ours.targets = theirs.targets, false) AS pruned
    FROM boundary_entries one
    JOIN boundary other ON other.block = one.block AND other.id = neighbor
    LEFT JOIN core_entries ours ON ours.block = one.block AND ours.id = one.id
    LEFT JOIN core_entries theirs ON theirs.block = one.block AND theirs.id = other.id
)"""

# Requires BOUNDARY. Defines subgraph(block, src, dst, touches_core), with edges in both directions.
SUBGRAPH = """
subgraph_edges AS (
    SELECT block, id AS src, neighbor AS dst, true AS touches_core FROM core JOIN entries USING (id)
    UNION SELECT block, low_id, high_id, false FROM boundary_edges WHERE NOT pruned
),
subgraph AS (
    SELECT * FROM subgraph_edges WHERE src <> dst
    UNION SELECT block, dst, src, touches_core FROM subgraph_edges WHERE src <> dst
)"""

# Requires subgraph. Defines seen(block, source, id, hops) for ordered pairs of core vertices, and
# shares, the fraction of pairs at each distance.
BLOCK_PATHS = """
walks AS (
    SELECT block, id AS source, id, 0 AS hops FROM core
    UNION
    SELECT walks.block, source, dst, hops + 1
    FROM walks JOIN subgraph ON subgraph.block = walks.block AND src = id
    WHERE hops < 5
),
seen AS (
    SELECT block, source, id, min(hops) AS hops
    FROM walks SEMI JOIN core USING (block, id)
    WHERE source <> id
    GROUP BY block, source, id
),
shares AS (
    SELECT block, hops, count(*) AS n_pairs, n_pairs / (n * (n - 1)) AS fraction
    FROM seen JOIN (SELECT block, count(*) AS n FROM core GROUP BY block) USING (block)
    GROUP BY block, hops, n
)"""

EDGE_STATES = """
states AS (
    SELECT least(src, dst) AS low_id, greatest(src, dst) AS high_id,
        last(lower(trim(op, ' ')) ORDER BY changed_at, change_id) = 'add' AS present,
        last(change_id ORDER BY changed_at, change_id) AS deciding_id,
        count(DISTINCT change_id) AS n_changes
    FROM edge_changes
    WHERE COLUMNS(*) IS NOT NULL AND lower(trim(op, ' ')) IN ('add', 'remove')
    GROUP BY low_id, high_id
)"""


def chunked(lists_per_chunk: int) -> str:
    """Return the CTE chunked(id, degree, id_rank, chunk). Requires degrees."""
    return f"""
chunked AS (
    SELECT *, row_number() OVER (ORDER BY id) - 1 AS id_rank, id_rank // {lists_per_chunk} AS chunk
    FROM degrees
)"""


def dealt(n_blocks: int) -> str:
    """Return the CTEs dealt, which assigns a block to each row of chunked, and blocks(block)."""
    return f"""
dealt AS (
    SELECT *, least(
        (row_number() OVER (PARTITION BY chunk ORDER BY md5(concat('assign:42:', id))) - 1)
            // greatest(1, floor(count(*) OVER (PARTITION BY chunk) / {n_blocks} + 0.5)::BIGINT),
        {n_blocks - 1}
    )::INTEGER AS block
    FROM chunked
),
blocks AS (SELECT range::INTEGER AS block FROM range({n_blocks}))"""
