"""Streaming jobs that maintain edge tables.

Like all streaming jobs, each takes a streaming DataFrame and a directory for its tables and
checkpoints. Restarting with the same directory resumes from the checkpoint. By default a job
processes the available data and stops. Set ``every`` to a trigger interval such as ``"1 minute"``
to keep it running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphgauge.operators.changes import (
    get_latest_edge_states,
    filter_invalid_changes,
    filter_valid_changes,
)
from graphgauge.operators.graph import add_canonical_endpoints
from graphgauge.sources.edge_list import malformed_lines, parse_edges
from graphgauge.sources.files import Folder
from graphgauge.streaming.runner import (
    RunningJob,
    start_foreach_batch,
    start_quarantine,
)
from graphgauge.streaming.tables import UpsertTable

EDGE_KEY = ("low_id", "high_id")
EDGE_KEY_SCHEMA = "low_id bigint, high_id bigint"


def ingest_edges(lines: DataFrame, path: str, every: str | None = None) -> RunningJob:
    """Ingest edge-list lines as one row per undirected edge, with its line count and first file."""
    job_dir = Folder(lines.sparkSession, path)
    table = UpsertTable(
        job_dir / "edges",
        EDGE_KEY,
        f"{EDGE_KEY_SCHEMA}, n_lines bigint, first_file string",
    )
    edges = (
        add_canonical_endpoints(parse_edges(lines))
        .groupBy(*EDGE_KEY)
        .agg(expr("count(1) AS n_lines"), expr("min(file_name) AS first_file"))
    )
    return RunningJob(
        table,
        [
            start_foreach_batch(edges, table.upsert, job_dir, every),
            start_quarantine(malformed_lines(lines), job_dir, every),
        ],
    )


def track_edge_states(
    changes: DataFrame, path: str, every: str | None = None
) -> RunningJob:
    """Track whether each changed edge is present, handling late and duplicate changes."""
    job_dir = Folder(changes.sparkSession, path)
    schema = f"{EDGE_KEY_SCHEMA}, present boolean, change_id bigint, n_changes bigint"
    table = UpsertTable(job_dir / "states", EDGE_KEY, schema)
    states = get_latest_edge_states(
        filter_valid_changes(changes).dropDuplicates(["change_id"])
    )
    return RunningJob(
        table,
        [
            start_foreach_batch(states, table.upsert, job_dir, every),
            start_quarantine(filter_invalid_changes(changes), job_dir, every),
        ],
    )
