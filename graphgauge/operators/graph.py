"""Edge table helpers and the undirected graph used by the whole-graph metrics."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from graphgauge.plans.broadcast import can_broadcast
from graphgauge.plans.scratch import ScratchTable, save
from graphgauge.plans.sizing import small_tasks
from graphgauge.plans.skew import HotKeys, hot_rows

# Vertices below this degree are ranked by id alone, which keeps the degree lookup table small.
_RANKED_DEGREE = 64


def drop_null_endpoints(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``src`` or ``dst``."""
    return df.filter("src IS NOT NULL AND dst IS NOT NULL")


def event_edges(events: DataFrame) -> DataFrame:
    """Deduplicate an at-least-once event log and return one edge per event."""
    return (
        drop_null_endpoints(events)
        .select("event_id", "src", "dst")
        .distinct()
        .drop("event_id")
    )


def add_canonical_endpoints(
    edges: DataFrame, src: str = "src", dst: str = "dst"
) -> DataFrame:
    """Add ``low_id`` and ``high_id``, dropping rows with a null endpoint."""
    return edges.filter(f"{src} IS NOT NULL AND {dst} IS NOT NULL").selectExpr(
        f"least({src}, {dst}) AS low_id", f"greatest({src}, {dst}) AS high_id", "*"
    )


def canonical_edges(edges: DataFrame) -> DataFrame:
    """Aggregate edges to one row per unordered vertex pair, including self-loops.

    ``copies`` counts the pair's edges, and ``n_upward`` those that start at ``low_id``. ``mutual``
    is true if two distinct vertices have edges in both directions.
    """
    return (
        add_canonical_endpoints(edges)
        .groupBy("low_id", "high_id")
        .agg(expr("count(1) AS copies"), expr("count_if(src = low_id) AS n_upward"))
        .withColumn("mutual", expr("n_upward > 0 AND n_upward < copies"))
    )


def simple_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Return the deduplicated undirected edges, excluding self-loops."""
    pairs = add_canonical_endpoints(edges.filter(f"{src} <> {dst}"), src, dst)
    return pairs.select("low_id", "high_id").distinct()


def edge_vertices(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Return the distinct edge endpoints as ``id``."""
    return edges.selectExpr(f"explode(array({src}, {dst})) AS id").distinct()


def to_symmetric_arcs(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand each undirected edge into two arcs, one per direction."""
    endpoints = edges.selectExpr("*", "explode(array(low_id, high_id)) AS id")
    return endpoints.selectExpr(
        *extra_cols, "id", "if(id = low_id, high_id, low_id) AS neighbor"
    )


class Graph:
    """A materialised table of undirected edges with lazily computed degrees and hubs.

    ``edges`` has one row per pair ``low_id, high_id`` and may have additional columns. If it has a
    ``copies`` column, degrees include that edge multiplicity.
    """

    def __init__(self, edges: DataFrame):
        self._edge_table = save(edges)
        self.edges = self._edge_table.rows
        self.n_pairs = self._edge_table.n_rows

    @classmethod
    def simple(
        cls,
        edges: DataFrame,
        src: str = "src",
        dst: str = "dst",
        in_order: bool = False,
    ) -> Graph:
        """Build a simple undirected graph, dropping duplicate edges and self-loops.

        ``in_order`` sorts the edges within partitions, which improves compression both on write
        and in every shuffle that reads them.
        """
        pairs = simple_edges(edges, src, dst)
        return cls(
            pairs.sortWithinPartitions("low_id", "high_id") if in_order else pairs
        )

    @classmethod
    def with_repeats(cls, edges: DataFrame) -> Graph:
        """Build a multigraph in which every parallel edge counts and self-loops count twice."""
        return cls(canonical_edges(edges).select("low_id", "high_id", "copies"))

    @cached_property
    def arcs(self) -> DataFrame:
        return to_symmetric_arcs(self.edges)

    @cached_property
    def _degree_table(self) -> ScratchTable:
        copies_expr = "copies" if "copies" in self.edges.columns else "1L AS copies"
        degrees = (
            to_symmetric_arcs(self.edges, copies_expr)
            .groupBy("id")
            .agg(expr("sum(copies) AS degree"))
        )
        with small_tasks(degrees.sparkSession, self.n_pairs):
            return save(degrees, largest=F.max("degree"))

    @property
    def degrees(self) -> DataFrame:
        """``id, degree`` for every vertex."""
        return self._degree_table.rows

    @property
    def n_vertices(self) -> int:
        return self._degree_table.n_rows

    @property
    def max_degree(self) -> int:
        return self._degree_table.measured["largest"] or 0

    @cached_property
    def hubs(self) -> HotKeys:
        """The hot keys: vertices with too many edges for a single task."""
        if self.n_pairs < hot_rows(self.edges.sparkSession):
            return HotKeys()
        return HotKeys.from_counts(self.degrees, self.max_degree)

    def pointed(self, *extra_cols: str) -> DataFrame:
        """Orient each edge towards its higher-ranked endpoint, as ``id, neighbor, rank``."""
        edges = self.edges
        high_degree = save(self.degrees.filter(col("degree") >= _RANKED_DEGREE))
        for side in ("low", "high"):
            ranks = high_degree.rows.toDF(f"{side}_id", f"{side}_rank")
            edges = self.hubs.join(
                edges, ranks, f"{side}_id", "left", n_few=high_degree.n_rows
            )
        is_forward = "low_rank <= high_rank"
        return edges.fillna(0, ["low_rank", "high_rank"]).selectExpr(
            f"if({is_forward}, low_id, high_id) AS id",
            f"if({is_forward}, high_id, low_id) AS neighbor",
            "greatest(low_rank, high_rank) AS rank",
            *extra_cols,
        )

    @cached_property
    def ahead(self) -> ScratchTable:
        """Forward adjacency lists ``id, degree, ids``, sorted by rank. Hubs have short lists."""
        with small_tasks(self.edges.sparkSession, self.n_pairs):
            adjacency_lists = (
                self.pointed()
                .repartition("id")
                .groupBy("id")
                .agg(
                    expr(
                        "sort_array(collect_list(struct(rank, neighbor))).neighbor AS ids"
                    )
                )
            )
            n_wedges = expr("sum(bigint(size(ids)) * size(ids))")
            return save(self.degrees.join(adjacency_lists, "id"), n_wedges=n_wedges)

    @property
    def arcs_ahead(self) -> DataFrame:
        """``id, degree, neighbor`` for every oriented edge, with the degree of its source."""
        return self.ahead.rows.selectExpr("id", "degree", "explode(ids) AS neighbor")

    def edges_with(self, vertex_attrs: DataFrame) -> DataFrame:
        """Join ``vertex_attrs(id, x)`` to both edge endpoints, as ``low_x`` and ``high_x``."""
        return join_on_endpoints(self.edges, vertex_attrs, self.hubs)

    def arcs_with(self, vertex_attrs: DataFrame) -> DataFrame:
        """Join ``vertex_attrs(id, x)`` to the destination of every arc, as ``neighbor_x``."""
        neighbor_attrs = _prefix_columns(vertex_attrs, "neighbor").withColumnRenamed(
            "neighbor_id", "neighbor"
        )
        return self.hubs.join(self.arcs, neighbor_attrs, "neighbor")


class MaterializedGraph(Graph):
    """A graph whose edges are already materialised and counted, so they are not rewritten."""

    def __init__(self, edges: DataFrame, n_pairs: int):
        self.edges = edges
        self.n_pairs = n_pairs


def join_on_endpoints(
    edges: DataFrame, vertex_attrs: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Inner-join a per-vertex table on ``low_id`` and ``high_id``, dropping unmatched edges."""
    for side in ("low", "high"):
        edges = hubs.join(edges, _prefix_columns(vertex_attrs, side), f"{side}_id")
    return edges


def flag_endpoints(edges: DataFrame, vertices: ScratchTable) -> DataFrame:
    """Add ``low_hit`` and ``high_hit``: whether each endpoint is in the distinct ``vertices``."""
    hubs = HotKeys()
    if not can_broadcast(edges.sparkSession, vertices.n_rows):
        hubs = HotKeys.of(edges, "low_id", "high_id")
    flags = vertices.rows.selectExpr("id", "true AS hit")
    for side in ("low", "high"):
        edges = hubs.join(
            edges,
            _prefix_columns(flags, side),
            f"{side}_id",
            "left",
            n_few=vertices.n_rows,
        )
    return edges.fillna(False, ["low_hit", "high_hit"])


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*(f"{prefix}_{name}" for name in df.columns))
