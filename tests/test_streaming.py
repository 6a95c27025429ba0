"""Tests for streaming jobs under restarts and crashes. The corrupt records are synthetic."""

from __future__ import annotations

from datetime import date
from itertools import combinations

import pytest
from pyspark.errors import StreamingQueryException

from graphgauge.sources.files import Folder
from graphgauge.sources.literals import literal_table
from graphgauge.sources.schemas import CHANGES, EVENTS
from graphgauge.streaming import edges, measures, tables
from graphgauge.streaming.runner import replay_rows, stream_lines, stream_rows
from graphgauge.streaming.tables import UpsertTable
from tests.comparing import assert_rows
from tests.plain import write_files


def _make_timestamp(day):
    return f"2024-03-{day:02d}T12:00:00"


# The second batch duplicates an event and a vertex pair, closes one triangle, adds two edges of
# another, and includes a late-arriving event that predates its stored edge.
EVENT_BATCHES = [
    [
        (1, 1, 2, _make_timestamp(2), _make_timestamp(2)),
        (2, 2, 3, _make_timestamp(2), _make_timestamp(3)),
        (3, 5, 5, _make_timestamp(3), _make_timestamp(3)),
    ],
    [
        (1, 1, 2, _make_timestamp(2), _make_timestamp(2)),
        (4, 3, 2, _make_timestamp(1), _make_timestamp(9)),
        (5, 1, 3, _make_timestamp(3), _make_timestamp(3)),
        (6, 4, 1, None, _make_timestamp(3)),
        (7, 4, 2, _make_timestamp(3), _make_timestamp(3)),
        (8, None, 2, _make_timestamp(4), _make_timestamp(4)),
    ],
]


@pytest.fixture(scope="module")
def session(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "2")
    return new_session


@pytest.fixture
def run_with_a_crash(session, tmp_path, monkeypatch):
    """Return a function that runs a job on two batches, crashing and restarting during the second.

    The crash is injected immediately after an upsert.
    """
    input_dir = tmp_path / "inbox"
    original_upsert = UpsertTable.upsert

    def upsert_and_crash(table, rows, batch_id):
        original_upsert(table, rows, batch_id)
        raise InterruptedError

    def run(job, batches, schema=None):
        def write_batch(batch):
            if schema is None:
                write_files(input_dir, batch)
            else:
                literal_table(session, batch, schema).write.parquet(
                    str(input_dir), mode="append"
                )

        def run_job():
            path = str(input_dir)
            source = (
                stream_rows(session, path, schema)
                if schema
                else stream_lines(session, path)
            )
            return job(source, str(tmp_path / "job")).result()

        write_batch(batches[0])
        run_job()
        write_batch(batches[1])
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(UpsertTable, "upsert", upsert_and_crash)
            run_job()
        return run_job()

    return run


def test_degrees(run_with_a_crash):
    degrees_df = run_with_a_crash(measures.track_degrees, EVENT_BATCHES, EVENTS)
    assert_rows(degrees_df, [(1, 3), (2, 3), (3, 2), (4, 2)])


def test_triangles(run_with_a_crash):
    counts_df = run_with_a_crash(measures.track_triangles, EVENT_BATCHES, EVENTS)
    assert_rows(counts_df, [(1, 2), (2, 2), (3, 1), (4, 1)])


def test_daily_stats(run_with_a_crash):
    daily_stats_df = run_with_a_crash(measures.track_daily_stats, EVENT_BATCHES, EVENTS)
    expected = {1: (1, 1, 2, 1), 2: (2, 0, 3, 1), 3: (3, 0, 5, 2)}
    assert_rows(
        daily_stats_df,
        [(date(2024, 3, day), *stats) for day, stats in expected.items()],
    )


def test_edge_ingest(run_with_a_crash, session, tmp_path):
    file_batches = [
        {"b.txt": "1 2\noops\n3 3\n"},
        {"a.txt": "# note\n2 1\n1 x\n", "c.txt": "3 3\n"},
    ]
    edges_df = run_with_a_crash(edges.ingest_edges, file_batches)
    assert_rows(edges_df, [(1, 2, 2, "a.txt"), (3, 3, 2, "b.txt")])
    rejected_df = session.read.parquet(str(tmp_path / "job" / "quarantine"))
    assert_rows(rejected_df, [("a.txt", "1 x"), ("b.txt", "oops")])


def test_edge_states(run_with_a_crash, session, tmp_path):
    newer = (5, 1, 2, "remove", _make_timestamp(5))
    tied = (6, 3, 4, "remove", _make_timestamp(1))
    invalid = (8, 1, 2, "touch", _make_timestamp(9))
    late_batch = [
        newer,
        (9, 2, 1, "add", _make_timestamp(1)),
        (7, 4, 3, " ADD", _make_timestamp(1)),
        invalid,
    ]
    states_df = run_with_a_crash(
        edges.track_edge_states, [[newer, tied], late_batch], CHANGES
    )
    assert_rows(states_df, [(1, 2, False, 5, 2), (3, 4, True, 7, 2)])
    rejected_df = session.read.parquet(str(tmp_path / "job" / "quarantine"))
    assert_rows(rejected_df.select("change_id", "reason"), [(8, "unknown_op")])


def test_block_estimates(run_with_a_crash):
    file_batches = [{"part-7": "1:2_u\n2:\n"}, {"part-3": "3:4_u\nbroken\n"}]
    estimates_df = run_with_a_crash(measures.track_block_estimates, file_batches)
    assert_rows(estimates_df, [(3, 1, 1.0, 1, None), (7, 3, 2 / 3, 1, None)])


def test_backfill_runs_in_multiple_batches(session, tmp_path):
    events_df = session.range(60).selectExpr("id AS src", "id + 1 AS dst")
    job = measures.track_degrees(
        replay_rows(events_df, f"{tmp_path}/in", 3), f"{tmp_path}/job"
    )
    assert job.result().count() == 61
    assert job.table.n_batches() == 3


def test_table_reads_start_at_latest_snapshot(session, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "SNAPSHOT_INTERVAL", 3)
    table = UpsertTable(Folder(session, str(tmp_path)), ["id"], "id int, n bigint")
    for batch_id in range(5):
        table.add(
            literal_table(session, [(-1, 1), (batch_id, 10)], table.schema), batch_id
        )
    (tmp_path / "batch-0000000005" / "v00001").mkdir(parents=True)

    assert_rows(table.read(), [(-1, 5), *((batch_id, 10) for batch_id in range(5))])
    assert_rows(table.read(before=2), [(-1, 2), (0, 10), (1, 10)])
    assert {row._batch for row in table.history().collect()} == {3, 4}


def _count_rows_read(session, action):
    """Call ``action`` and return the number of rows its stages read from files."""
    context = session.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@pytest.fixture
def feed(session, tmp_path):
    """Return a function that processes events as a job's next batch and returns the job's result."""
    input_dir = str(tmp_path / "inbox")

    def run(job, events):
        literal_table(session, events, EVENTS).write.parquet(input_dir, mode="append")
        return job(
            stream_rows(session, input_dir, EVENTS), str(tmp_path / "job")
        ).result()

    return run


def _make_events(pairs, day=1):
    return [
        (10_000 * day + i, *pair, _make_timestamp(day), _make_timestamp(day))
        for i, pair in enumerate(pairs)
    ]


def test_row_count_scans_only_batches_missing_count_metadata(session, tmp_path):
    table = UpsertTable(Folder(session, str(tmp_path)), ["id"], "id bigint")
    table.upsert(session.range(100), 0)
    for batch_id in (1, 2):
        uncounted_dir = tmp_path / f"batch-{batch_id:010d}" / "v00001"
        session.range(batch_id).write.parquet(str(uncounted_dir))
    (uncounted_dir / "_ROW_COUNT").touch()

    assert [table.n_rows(before) for before in (0, 1, 2, None)] == [0, 100, 101, 103]
    assert _count_rows_read(session, table.n_rows) == 3


def test_large_batch_reads_stored_edges_only_twice(session, feed):
    pairs = list(combinations(range(60), 2))
    feed(measures.track_triangles, _make_events(pairs[:1000]))
    n_read = _count_rows_read(
        session, lambda: feed(measures.track_triangles, _make_events(pairs[1000:], 2))
    )
    assert (n_read - len(pairs[1000:])) // len(pairs) == 2


def test_triangles_across_edge_case_batches_and_snapshots(feed, monkeypatch):
    monkeypatch.setattr(tables, "SNAPSHOT_INTERVAL", 2)
    invalid_pairs = [(None, 1), (1, None), (None, None), (2, 2)]
    pairs = list(combinations(range(5), 2))
    assert_rows(feed(measures.track_triangles, _make_events(invalid_pairs)), [])
    assert_rows(
        feed(measures.track_triangles, 2 * _make_events([*pairs[:3], (1, 0)], 2)), []
    )
    partial_counts_df = feed(
        measures.track_triangles, _make_events(pairs[:-1] + invalid_pairs, 3)
    )
    assert_rows(partial_counts_df, [(0, 5), (1, 5), (2, 5), (3, 3), (4, 3)])
    assert_rows(
        feed(measures.track_triangles, _make_events(pairs, 4)),
        [(v, 6) for v in range(5)],
    )


def test_daily_stats_read_stored_and_changed_rows_only_once(session, feed):
    n = 1000
    feed(measures.track_daily_stats, _make_events((v, v + n) for v in range(n)))
    batch = _make_events(((v, v + 2 * n) for v in range(n)), 2)
    n_read = _count_rows_read(session, lambda: feed(measures.track_daily_stats, batch))
    # Each event is read once on ingestion and once for each of three metrics. Both batches store
    # two active vertices and one edge per event.
    assert n_read // n == 4 + 2 * 3


def test_daily_stats_across_edge_case_batches_and_snapshots(feed, monkeypatch):
    monkeypatch.setattr(tables, "SNAPSHOT_INTERVAL", 4)
    invalid_events = [
        *_make_events([(None, 1), (1, None)]),
        (1, 1, 2, None, _make_timestamp(1)),
    ]
    assert_rows(feed(measures.track_daily_stats, invalid_events), [])
    # The first-seen date of edge 0-1 moves earlier in a large batch, a small batch and a snapshot.
    star_edges = [(0, v) for v in range(21)]
    feed(measures.track_daily_stats, 2 * _make_events(star_edges, 9))
    feed(
        measures.track_daily_stats,
        _make_events(star_edges, 9) + _make_events(star_edges[1:11], 7),
    )
    feed(measures.track_daily_stats, [(None, 1, 0, _make_timestamp(5), None)] * 2)
    late_events = [
        (100 + v, v, 0, _make_timestamp(3), _make_timestamp(9)) for v in range(1, 16)
    ]
    expected = {
        3: (15, 15, 16, 15),
        5: (1, 0, 2, 0),
        7: (10, 0, 11, 0),
        9: (21, 0, 21, 5),
    }
    daily_stats_df = feed(measures.track_daily_stats, late_events + invalid_events)
    assert_rows(
        daily_stats_df,
        [(date(2024, 3, day), *stats) for day, stats in expected.items()],
    )


def test_lookup_filters_scan_only_for_small_key_sets(strained, tmp_path):
    table = UpsertTable(Folder(strained, str(tmp_path)), ["id"], "id bigint, n int")
    for batch_id in range(2):
        table.upsert(
            strained.range(batch_id, 20).selectExpr("id", f"{batch_id} AS n"), batch_id
        )

    filtered_df, unfiltered_df = (
        table.look_up(strained.range(n), 2, at_most=n) for n in (2, 3)
    )
    assert_rows(filtered_df, [(0, 0), (1, 1)])
    assert (
        "BroadcastHashJoin"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows(unfiltered_df, [(v, min(v, 1)) for v in range(20)])
    assert "Join" not in unfiltered_df._jdf.queryExecution().executedPlan().toString()
