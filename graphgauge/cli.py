"""Compute structural metrics of a large graph, exactly or by block sampling."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from graphgauge.estimators import ESTIMATORS
from graphgauge.functions.hashing import DEFAULT_SEED
from graphgauge.jobs import maintain, prepare, workflow
from graphgauge.jobs.estimate import run_estimator
from graphgauge.operators.paths import MAX_HOPS
from graphgauge.plans.scratch import scratch_scope
from graphgauge.queries.catalog import all_queries
from graphgauge.session import build_session
from graphgauge.sources import schemas
from graphgauge.sources.adjacency import FILE_FORMATS, PARQUET, TEXT
from graphgauge.sources.reports import Estimate, distribution_lines
from graphgauge.sources.store import open_store, read_vertex_index
from graphgauge.sources.text import read_numbered_lines
from graphgauge.streaming import edges, measures, runner

# Streaming job name -> (job function, Parquet input schema or None for text input).
STREAMS = {
    "edges": (edges.ingest_edges, None),
    "edge-states": (edges.track_edge_states, schemas.CHANGES),
    "degrees": (measures.track_degrees, schemas.EVENTS),
    "triangles": (measures.track_triangles, schemas.EVENTS),
    "daily-stats": (measures.track_daily_stats, schemas.EVENTS),
    "block-estimates": (measures.track_block_estimates, None),
}
_ESTIMATOR_OPTIONS = ("index_path", "n_vertices", "max_hops", "prune", "source_share")


def _build_adjacency(spark: SparkSession, args: Namespace) -> None:
    """Convert edge-list files into chunks of sorted adjacency lists."""
    prepare.build_adjacency(
        spark,
        args.input,
        args.output,
        args.directed,
        args.lists_per_chunk,
        strict=args.strict,
        chunk_format=args.chunk_format,
    )


def _build_blocks(spark: SparkSession, args: Namespace) -> None:
    """Randomly partition adjacency chunks into a block store."""
    prepare.build_blocks(
        spark,
        args.input,
        args.output,
        args.n_blocks,
        args.seed,
        chunk_format=args.chunk_format,
        store_format=args.store_format,
    )


def _estimate(spark: SparkSession, args: Namespace) -> None:
    """Run an estimator on a random sample of a store's blocks."""
    options = {name: getattr(args, name) for name in _ESTIMATOR_OPTIONS if name in args}
    name = args.estimator
    estimate = run_estimator(
        spark, name, args.store, args.output, args.ratio, args.seed, **options
    )
    _print_estimate(name, estimate)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the full workflow from edge-list files to estimates, reusing completed stages."""
    names = asdict(workflow.WorkflowSettings())
    settings = workflow.WorkflowSettings(
        **{name: getattr(args, name) for name in names}
    )
    results = workflow.estimate_from_edge_list(
        spark, args.input, args.work, settings, args.only
    )
    for name, estimate in results.items():
        _print_estimate(name, estimate)


def _import_edges(spark: SparkSession, args: Namespace) -> None:
    """Load edge-list files into a Parquet table."""
    prepare.import_edges(
        read_numbered_lines(spark, args.input), args.output, args.strict
    )


def _import_adjacency(spark: SparkSession, args: Namespace) -> None:
    """Load adjacency text files into a Parquet table."""
    prepare.import_adjacency(read_numbered_lines(spark, args.input), args.output)


def _import_store(spark: SparkSession, args: Namespace) -> None:
    """Convert a text block store to Parquet."""
    maintain.import_block_store(spark, args.input, args.store)


def _export_store(spark: SparkSession, args: Namespace) -> None:
    """Export a store in text format."""
    maintain.copy_store(open_store(spark, args.store), args.output, TEXT)


def _repartition_store(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of a store, repartitioned into a different number of blocks."""
    maintain.repartition_store(
        open_store(spark, args.store), args.output, args.n_blocks, args.seed
    )


def _repair_index(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the vertex index and show the old index's entry counts by status."""
    lists = open_store(spark, args.store).read_blocks()
    index = read_vertex_index(spark, args.index)
    maintain.repair_vertex_index(lists, index, args.output).groupBy(
        "status"
    ).count().show()


def _merge_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet table of edge changes into a new version of a store."""
    changes = spark.read.schema(schemas.CHANGES).parquet(args.changes)
    maintain.merge_edge_changes(changes, args.store, args.seed)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table as files arrive in a directory."""
    job, schema = STREAMS[args.job]
    if schema is None:
        source = runner.stream_lines(spark, args.input, args.files_per_batch)
    else:
        source = runner.stream_rows(spark, args.input, schema, args.files_per_batch)
    _show_or_write(job(source, args.work, args.every).result(), args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a directory of tables."""
    queries = all_queries()
    if args.name not in queries:
        raise ValueError(f"no query is called {args.name!r}; see list-queries")
    _show_or_write(queries[args.name].run(spark, args.tables), args.output)


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        df.show(truncate=80)
    else:
        df.write.parquet(output_path)


def _print_estimate(name: str, estimate: Estimate) -> None:
    for metric, value in estimate.summary.items():
        print(f"{name}.{metric}={value}")
    if name == "path_lengths":
        for row in distribution_lines(estimate.distribution).collect():
            print(row.line)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="graphgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        action: Callable,
        *positionals: str,
        seeded: bool = False,
        doc: str | None = None,
    ) -> ArgumentParser:
        help_text = doc or action.__doc__
        sub = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        sub.set_defaults(action=action)
        for arg_name in positionals:
            sub.add_argument(arg_name)
        if seeded:
            sub.add_argument("--seed", type=int, default=DEFAULT_SEED)
        return sub

    sub = add_command("build-adjacency", _build_adjacency, "input", "output")
    sub.add_argument(
        "directed", type=int, choices=(0, 1), help="1 labels out- and in-neighbours"
    )
    sub.add_argument(
        "lists_per_chunk", type=int, help="best a multiple of the number of blocks"
    )
    sub.add_argument("--strict", action="store_true", help="fail on a malformed line")
    sub.add_argument("--chunk-format", choices=FILE_FORMATS, default=TEXT)

    sub = add_command("build-blocks", _build_blocks, "input", "output", seeded=True)
    sub.add_argument("n_blocks", type=int)
    sub.add_argument("--chunk-format", choices=FILE_FORMATS, default=TEXT)
    sub.add_argument("--store-format", choices=FILE_FORMATS, default=PARQUET)

    for name in ESTIMATORS:
        slug, doc = name.replace("_", "-"), ESTIMATORS[name].__doc__
        sub = add_command(
            f"estimate-{slug}", _estimate, "store", "output", seeded=True, doc=doc
        )
        sub.set_defaults(estimator=name)
        sub.add_argument("ratio", type=float, help="the share of the blocks to sample")
        if name == "degree":
            sub.add_argument(
                "--n-vertices", type=int, help="spares a scan of a whole text store"
            )
        else:
            sub.add_argument(
                "--index", dest="index_path", help="a vertex index, to skip blocks"
            )
        if name == "path_lengths":
            sub.add_argument("--max-hops", type=int, default=MAX_HOPS)
            sub.add_argument("--no-prune", dest="prune", action="store_false")
            sub.add_argument("--source-share", type=float, default=1.0)

    sub = add_command("run", _run, "input", "work")
    for name, default in asdict(workflow.WorkflowSettings()).items():
        sub.add_argument(
            f"--{name.replace('_', '-')}", type=type(default), default=default
        )
    sub.add_argument("--only", nargs="+", choices=ESTIMATORS, default=tuple(ESTIMATORS))

    sub = add_command("import-edges", _import_edges, "input", "output")
    sub.add_argument("--strict", action="store_true", help="fail on a malformed line")
    add_command("import-adjacency", _import_adjacency, "input", "output")
    add_command("import-store", _import_store, "input", "store")
    add_command("export-store", _export_store, "store", "output")
    sub = add_command(
        "redeal-store", _repartition_store, "store", "output", seeded=True
    )
    sub.add_argument("n_blocks", type=int)
    add_command("repair-index", _repair_index, "store", "index", "output")
    add_command("merge-changes", _merge_changes, "changes", "store", seeded=True)

    sub = add_command("stream", _stream)
    sub.add_argument("job", choices=STREAMS)
    sub.add_argument("input")
    sub.add_argument("work", help="holds the job's tables and progress")
    sub.add_argument(
        "--every", help='keep running and look this often, as in "1 minute"'
    )
    sub.add_argument("--files-per-batch", type=int)
    sub.add_argument(
        "--output", help="write the final table as Parquet instead of showing it"
    )

    sub = add_command("query", _query, "name", "tables")
    sub.add_argument(
        "--output", help="write the result as Parquet instead of showing it"
    )
    sub = subparsers.add_parser("list-queries", help="List the ready-made queries.")
    sub.set_defaults(action=None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.action is None:
        for name, query in all_queries().items():
            print(f"{name:30} {query.purpose}")
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("graphgauge").setLevel(logging.INFO)
    try:
        with scratch_scope():
            args.action(build_session(), args)
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        print(f"graphgauge: {error}", file=sys.stderr)
        return 1
    return 0
