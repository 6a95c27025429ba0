"""One-hop neighborhood expansion of a vertex sample.

The *core* is the set of sampled vertices, and the *boundary* is the set of their neighbors outside
the core. Clustering estimates combine the sampled blocks into one core. Path-length estimates
process each block separately, so a vertex is in the boundary of every other block that has it as a
neighbor.
"""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from graphgauge.functions.bitsets import WORD_BITS
from graphgauge.operators.adjacency import (
    adjacency_to_arcs,
    count_entries,
    find_hubs,
    select_vertices,
)
from graphgauge.operators.graph import add_canonical_endpoints
from graphgauge.plans.broadcast import prefilter_by_ids
from graphgauge.plans.scratch import materialize, save
from graphgauge.plans.sizing import small_tasks
from graphgauge.plans.skew import HotKeys

NO_BLOCK = -1

# Approximate size of an adjacency list in narrow rows. Each core entry may fetch one list.
_ROWS_PER_LIST = 8


def boundary_vertices(core: DataFrame, *group_cols: str) -> DataFrame:
    """Return the neighbors of the core that are outside it, with their ``n_core_neighbors``.

    When grouped by ``"block"``, each block is treated as a separate core.
    """
    neighbors = adjacency_to_arcs(core, *group_cols).selectExpr(
        *group_cols, "neighbor AS id", "id AS lister"
    )
    neighbor_counts = neighbors.groupBy(*group_cols, "id").agg(
        expr("count(DISTINCT lister) AS n_core_neighbors")
    )
    return neighbor_counts.join(select_vertices(core), [*group_cols, "id"], "left_anti")


def locate_blocks(
    requested_ids: DataFrame, index: DataFrame, *group_cols: str
) -> DataFrame:
    """Count the distinct requested ids that the index maps to each block.

    An id is counted in every block it maps to, or under ``NO_BLOCK`` if it has no match.
    """
    ids = save(
        requested_ids.filter("id IS NOT NULL").select(*group_cols, "id").distinct()
    )
    hot_keys = (
        HotKeys.of(ids.rows, "id", n_rows=ids.n_rows) if group_cols else HotKeys()
    )
    id_to_block = prefilter_by_ids(index, ids).select("id", "block").distinct()
    return (
        hot_keys.join(ids.rows, id_to_block, "id", "left")
        .fillna(NO_BLOCK, ["block"])
        .groupBy(*group_cols, "block")
        .agg(expr("count(1) AS n_vertices"))
    )


def fetch_adjacency(requested_ids: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Look up adjacency lists for distinct ids. An unmatched id gets one row with null ``degree``.

    Segments after the first use an inner join, because Spark cannot split a skewed key on the
    nullable side of an outer join.
    """
    id_table = save(requested_ids)
    candidates = prefilter_by_ids(adjacency, id_table)
    # Force a sort-merge join: broadcasting would put the lists in the id table's few partitions.
    first_segments = candidates.filter("start = 0").hint("merge")
    joined = id_table.rows.join(first_segments, "id", "left").fillna(0, ["start"])
    return joined.unionByName(candidates.filter("start > 0").join(id_table.rows, "id"))


def closed_neighborhood(core: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Union the core with its boundary's lists from ``adjacency``, adding an ``is_core`` flag."""
    boundary = fetch_adjacency(boundary_vertices(core).select("id"), adjacency)
    return core.withColumn("is_core", lit(True)).unionByName(
        boundary.withColumn("is_core", lit(False))
    )


class Neighborhood:
    """A materialized closed neighborhood with all estimator inputs, so the store is read once."""

    def __init__(self, flagged_adjacency: DataFrame):
        self._table = save(
            flagged_adjacency.select(
                "id", "is_core", "block", "degree", "start", "neighbors"
            ),
            n_entries=expr("coalesce(sum(array_size(neighbors)), 0)"),
            n_unlisted=expr("count_if(degree IS NULL)"),
            max_degree=expr("coalesce(max(degree), 0)"),
        )
        self.lists = self._table.rows
        self.core = self.lists.filter("is_core")

    @classmethod
    def around(cls, core: DataFrame, adjacency: DataFrame) -> Neighborhood:
        with small_tasks(core.sparkSession, _ROWS_PER_LIST * count_entries(core)):
            return cls(closed_neighborhood(core, adjacency))

    @classmethod
    def whole(cls, adjacency: DataFrame) -> Neighborhood:
        """Use all adjacency lists as the core, leaving only ids without a list in the boundary."""
        return cls.around(adjacency, adjacency.filter("false"))

    @property
    def unlisted(self) -> DataFrame:
        """The boundary ids that have no adjacency list."""
        return self.lists.filter("degree IS NULL").select("id")

    @property
    def n_entries(self) -> int:
        return self._table.measured["n_entries"]

    @property
    def n_unlisted(self) -> int:
        return self._table.measured["n_unlisted"]

    @property
    def max_degree(self) -> int:
        return self._table.measured["max_degree"]

    @cached_property
    def hubs(self) -> HotKeys:
        return find_hubs(self.lists, self.n_entries)


def _anchored_boundaries(neighborhood: Neighborhood) -> DataFrame:
    """Return ``block, id, anchor`` for the boundary vertices of each block.

    If a vertex's adjacency list has exactly one entry in the block, ``anchor`` is that entry.
    Otherwise it is null.
    """
    core = save(select_vertices(neighborhood.core).select("block", "id"))
    core_neighbors = adjacency_to_arcs(neighborhood.core, "block").selectExpr(
        "block", "neighbor AS id", "true AS listed"
    )
    inbound_arcs = prefilter_by_ids(
        adjacency_to_arcs(neighborhood.lists).toDF("lister", "id"), core
    )
    core_entries = neighborhood.hubs.join(inbound_arcs, core.rows, "id").selectExpr(
        "block", "lister AS id", "id AS neighbor"
    )
    return (
        core.rows.withColumn("own", lit(True))
        .unionByName(core_neighbors, allowMissingColumns=True)
        .unionByName(core_entries, allowMissingColumns=True)
        .groupBy("block", "id")
        .agg(
            expr("count(listed) > 0 AND count(own) = 0 AS in_boundary"),
            expr("if(count(neighbor) = 1, min(neighbor), null) AS anchor"),
        )
        .filter("in_boundary")
        .drop("in_boundary")
    )


def boundary_edges(neighborhood: Neighborhood) -> DataFrame:
    """Return ``block, low_id, high_id, pruned`` for the edges within each block's boundary.

    An edge is flagged ``pruned`` if both endpoints have the same single core neighbor.

    Each edge is joined only to the blocks of the endpoint that is in fewer boundaries. A hub is in
    all of them, so its edges would otherwise be replicated once per block. Each vertex also has a
    one-word bitmask of its blocks, and candidates are prefiltered to the blocks set in both
    endpoints' masks. Blocks can collide on a bit, so the final join still verifies every edge.
    """
    skew_join = partial(neighborhood.hubs.sized_join, n_rows=neighborhood.n_entries)
    boundaries = materialize(_anchored_boundaries(neighborhood))
    block_bit = f"shiftleft(1L, pmod(block, {WORD_BITS}))"
    membership = boundaries.groupBy("id").agg(
        expr("count(1) AS reach"), expr(f"bit_or({block_bit}) AS marks")
    )
    arcs = adjacency_to_arcs(
        skew_join(neighborhood.lists, membership, "id"), "reach", "marks"
    )
    id_has_fewer_blocks = "reach < far_reach OR (reach = far_reach AND id <= neighbor)"
    edges = (
        skew_join(
            arcs, membership.toDF("neighbor", "far_reach", "far_marks"), "neighbor"
        )
        .selectExpr(
            f"if({id_has_fewer_blocks}, id, neighbor) AS rare",
            f"if({id_has_fewer_blocks}, neighbor, id) AS common",
            "marks & far_marks AS shared",
        )
        .filter("shared <> 0")
        .distinct()
    )
    candidates = skew_join(
        edges, boundaries.toDF("block", "rare", "rare_anchor"), "rare"
    )
    prefiltered = candidates.filter(f"(shared & {block_bit}) <> 0").drop("shared")
    matched = skew_join(
        prefiltered,
        boundaries.toDF("block", "common", "common_anchor"),
        "common",
        also=["block"],
    )
    return add_canonical_endpoints(matched, "rare", "common").selectExpr(
        "block",
        "low_id",
        "high_id",
        "coalesce(rare_anchor = common_anchor, false) AS pruned",
    )


def prune_boundary_edges(edges: DataFrame) -> DataFrame:
    """Drop the boundary edges flagged as ``pruned``.

    Distances of up to four hops between core vertices are preserved. Five-hop paths may be lost.
    """
    return edges.filter("NOT pruned").drop("pruned")


def block_subgraph(neighborhood: Neighborhood, prune: bool = True) -> DataFrame:
    """Return ``block, low_id, high_id, touches_core`` for each block's core and boundary edges."""
    core_arcs = adjacency_to_arcs(neighborhood.core, "block")
    core_edges = (
        add_canonical_endpoints(core_arcs, "id", "neighbor")
        .select("block", "low_id", "high_id")
        .distinct()
    )
    non_core_edges = boundary_edges(neighborhood)
    non_core_edges = (
        prune_boundary_edges(non_core_edges) if prune else non_core_edges.drop("pruned")
    )
    return (
        core_edges.withColumn("touches_core", lit(True))
        .unionByName(non_core_edges.withColumn("touches_core", lit(False)))
        .filter("low_id <> high_id")
    )
