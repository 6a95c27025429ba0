"""End-to-end CLI tests, from an input edge list to printed estimates."""

from __future__ import annotations

import pytest

from graphgauge.cli import main
from graphgauge.sources.literals import literal_table
from graphgauge.sources.schemas import CHANGES
from tests.comparing import assert_rows
from tests.plain import write_files, written_lines


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the captured output."""
    write_files(tmp_path / "edges", {"star.txt": "# a star\n1 2\n4 1\n1 3\n"})

    def run_command(command, status=0):
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
            == status
        )
        return "".join(capsys.readouterr())

    return run_command


def test_jobs_run_in_sequence(run, tmp_path):
    run("build-adjacency @edges @lists 0 4")
    run("build-blocks @lists/chunks @text 1 --store-format text")
    run("import-store @text @store")
    assert "degree.density=0.5" in run("estimate-degree @text @degree 1 --n-vertices 4")
    assert "global_clustering=0.0" in run("estimate-clustering @store @clustering 1")
    output = run(
        "estimate-joint-degree @text/blocks @joint 1 --index @text/index --seed 7"
    )
    assert "assortativity=-1.0" in output
    assert "(1,0.5)\n(2,0.5)\n" in run(
        "estimate-path-lengths @store @paths 1 --no-prune"
    )
    assert written_lines(tmp_path / "degree") == ["(1,3)", "(3,1)"]
    assert "refusing to overwrite" in run("estimate-degree @store @degree 1", status=1)
    assert "samples none" in run("estimate-degree @store @other 0.5", status=1)


def test_store_maintenance_commands(run, spark, tmp_path):
    write_files(tmp_path / "text", {"part-0": "1:2_u\n2:1_u\n"})
    write_files(tmp_path / "stale", {"part-0": "1\n9\n"})
    changes_df = literal_table(
        spark, [(1, 2, 3, "add", "2025-01-01T00:00:00")], CHANGES
    )
    changes_df.write.parquet(str(tmp_path / "changes"))
    run("import-store @text @store")
    run("merge-changes @changes @store")
    assert "orphan" in run("repair-index @store @stale @repaired")
    run("redeal-store @store @finer 3")
    run("export-store @finer @export")
    blocks = sorted(
        map(written_lines, (tmp_path / "export" / "blocks").glob("file_name=*"))
    )
    assert blocks == [["1:2_u"], ["2:1_u,3_u"], ["3:2_u"]]


def test_import_commands_convert_text_to_parquet(run, spark, tmp_path):
    write_files(tmp_path / "chunks", {"a": "7:8_o\n"})
    run("import-edges @edges @typed --strict")
    run("import-adjacency @chunks @lists")
    edges_df = spark.read.parquet(str(tmp_path / "typed" / "edges"))
    assert_rows(edges_df.drop("file_name"), [(2, 1, 2), (3, 4, 1), (4, 1, 3)])
    adjacency_df = spark.read.parquet(str(tmp_path / "lists" / "lists"))
    assert_rows(adjacency_df.select("id", "neighbors", "labels"), [(7, [8], ["o"])])


def test_run_command_executes_all_stages(run):
    output = run("run @edges @work --directed 1 --n-blocks 2 --ratio 1 --only degree")
    assert "degree.avg_degree=1.5" in output


def test_stream_command_writes_output_table(run, spark, tmp_path):
    run("stream edges @edges @job --output @table")
    edges_df = spark.read.parquet(str(tmp_path / "table"))
    assert_rows(edges_df, [(1, leaf, 1, "star.txt") for leaf in (2, 3, 4)])


def test_lists_and_runs_named_queries(run, sample_path):
    assert "top_hubs" in run("list-queries")
    assert "power_law_exponent" in run(f"query degree_summary {sample_path}")
    assert "no query is called" in run(f"query nonsense {sample_path}", status=1)


@pytest.mark.parametrize(
    "command", ["run @none @work", "build-adjacency @none @lists 0 4"]
)
def test_missing_input_is_reported(run, command):
    assert "does not exist" in run(command, status=1)


def test_directed_flag_must_be_0_or_1(run):
    with pytest.raises(SystemExit):
        run("build-adjacency @edges @lists 2 4")
