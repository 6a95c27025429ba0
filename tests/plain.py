"""Brute-force reference graph metrics in pure Python, and helpers for building small test inputs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from graphgauge.sources.literals import literal_table

AdjacencyMap = Mapping[int, set[int]]


def pairs(text: str) -> list[tuple[int, int]]:
    """Parse an edge string such as ``"1-2 2-3"`` into ``(src, dst)`` tuples."""
    return [tuple(map(int, edge.split("-"))) for edge in text.split()]


def make_edges_df(spark: SparkSession, edges: str | Iterable[tuple]) -> DataFrame:
    rows = pairs(edges) if isinstance(edges, str) else edges
    return literal_table(spark, rows, "src bigint, dst bigint")


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def write_text_store(folder: Path, edges: str, blocks: list[list[int]]) -> str:
    """Write a directory containing only block files, using the given vertex-to-block assignment."""
    graph = build_simple_graph(pairs(edges))
    lines = {v: f"{v}:{','.join(f'{w}_u' for w in sorted(graph[v]))}\n" for v in graph}
    files = {
        f"part-{block_id:05d}": "".join(map(lines.get, block))
        for block_id, block in enumerate(blocks)
    }
    return write_files(folder, files)


def written_lines(folder: Path) -> list[str]:
    """Return the lines of all Spark text part files under ``folder``, in file order."""
    files = sorted(folder.rglob("part-*.txt"))
    return [line for file in files for line in file.read_text().splitlines()]


def build_simple_graph(edges: Iterable[tuple]) -> AdjacencyMap:
    graph = defaultdict(set)
    for src, dst in edges:
        if None not in (src, dst) and src != dst:
            graph[src].add(dst)
            graph[dst].add(src)
    return dict(graph)


def compute_distances(graph: AdjacencyMap, source: int) -> dict[int, int]:
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbor in graph.get(vertex, ()):
            if neighbor not in distances:
                distances[neighbor] = distances[vertex] + 1
                queue.append(neighbor)
    return distances


def compute_neighborhood_sizes(graph: AdjacencyMap) -> list[dict[int, int]]:
    """Return each vertex's k-hop neighborhood size for k = 0, 1, ... until convergence."""
    reachable, sizes = {vertex: 1 << index for index, vertex in enumerate(graph)}, []
    while True:
        sizes.append(
            {vertex: bitset.bit_count() for vertex, bitset in reachable.items()}
        )
        next_reachable = dict(reachable)
        for vertex, neighbors in graph.items():
            for neighbor in neighbors:
                next_reachable[vertex] |= reachable[neighbor]
        if next_reachable == reachable:
            return sizes
        reachable = next_reachable


def count_closed_triplets(graph: AdjacencyMap, vertex: int) -> int:
    return sum(len(graph[vertex] & graph[neighbor]) for neighbor in graph[vertex])


def coefficient(graph: AdjacencyMap, vertex: int) -> float:
    degree = len(graph[vertex])
    return (
        count_closed_triplets(graph, vertex) / (degree * (degree - 1))
        if degree > 1
        else 0.0
    )


def compute_core_numbers(graph: AdjacencyMap) -> dict[int, int]:
    core_numbers, core, k = {}, set(graph), 0
    while core:
        core_numbers.update(dict.fromkeys(core, k))
        k += 1
        while low_degree_vertices := {
            vertex for vertex in core if len(graph[vertex] & core) < k
        }:
            core -= low_degree_vertices
    return core_numbers
