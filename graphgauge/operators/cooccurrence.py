"""Degree and triangle counts for a co-occurrence graph, where vertices sharing a group are linked.

Every group is a clique, so one large group would make the edge list grow quadratically. Only small
groups are expanded into edges. Vertices that belong to the same large groups are equivalent with
respect to those groups and are aggregated into one *cohort*. A cohort's *reach*, the union of its
groups' members, is stored as a bitset, and triangles are counted by intersecting bitsets instead
of being enumerated. Results are exact for any group size threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from graphgauge.functions.bitsets import BitSets
from graphgauge.operators.graph import Graph, simple_edges
from graphgauge.operators.triangles import triangle_counts_for_vertices
from graphgauge.plans.broadcast import broadcast_if_small
from graphgauge.plans.ranking import global_rank
from graphgauge.plans.scratch import ScratchTable, materialize, save
from graphgauge.plans.skew import HotKeys, shuffle_partitions
from graphgauge.plans.tallies import sum_by_key

MAX_EXPANDED_GROUP_SIZE = 64

# Vertex sets are sparse bitsets, with one row per non-empty tile of consecutive vertex indices.
_TILE_BITSETS = BitSets.holding(512)


def filter_multi_member_groups(memberships: DataFrame) -> DataFrame:
    """Return distinct ``group_id, id`` rows with ``group_size``, dropping single-member groups."""
    distinct_memberships = materialize(
        memberships.select("group_id", "id").dropna().distinct()
    )
    group_sizes = distinct_memberships.groupBy("group_id").agg(
        expr("count(1) AS group_size")
    )
    multi_member_groups = save(
        group_sizes.filter("group_size > 1"), largest=F.max("group_size")
    )
    hot_groups = HotKeys.from_counts(
        multi_member_groups.rows, multi_member_groups.measured["largest"] or 0
    )
    return materialize(
        hot_groups.join(distinct_memberships, multi_member_groups.rows, "group_id")
    )


def count_cooccurrence_triangles(
    memberships: DataFrame,
    targets: DataFrame,
    max_expanded_size: int = MAX_EXPANDED_GROUP_SIZE,
) -> DataFrame:
    """Return ``id, n_neighbors, n_closed`` for the ids in ``targets``, which must be distinct.

    ``memberships`` is the output of ``filter_multi_member_groups``. Vertices that share no group
    with a target are filtered out first.
    """
    targets = materialize(targets.select("id"))
    target_groups = materialize(
        memberships.join(targets, "id").select("group_id").distinct()
    )
    neighborhood_ids = materialize(
        memberships.join(target_groups, "group_id").select("id").distinct()
    )
    is_large = col("group_size") > max_expanded_size
    local_memberships = save(
        memberships.join(neighborhood_ids, "id"), n_in_large=count_if(is_large)
    )
    residual_graph = Graph(_clique_edges(local_memberships.rows.filter(~is_large)))
    partial_counts = []
    if local_memberships.measured["n_in_large"]:
        cohorts = _Cohorts(local_memberships.rows.filter(is_large))
        residual_graph = Graph(cohorts.edges_outside(residual_graph))
        partial_counts = cohorts.counters(residual_graph, targets)
    residual_counts = triangle_counts_for_vertices(
        residual_graph.edges, targets
    ).selectExpr("id", "n_neighbors", "2 * n_triangles AS n_closed")
    return sum_by_key(["id"], residual_counts, *partial_counts).join(
        targets, "id", "left_semi"
    )


def _clique_edges(small_groups: DataFrame) -> DataFrame:
    """Expand each group into clique edges. The caller must filter out large groups first."""
    return simple_edges(
        small_groups.groupBy("group_id")
        .agg(expr("collect_list(id) AS ids"))
        .selectExpr("ids", "posexplode(ids) AS (place, src)")
        .selectExpr("src", "explode(slice(ids, 1, place)) AS dst")
    )


def _build_bitsets(df: DataFrame, key: str, index_col: str) -> ScratchTable:
    """Build a bitset of the ``index_col`` values for each key, stored as ``tile, bits`` rows."""
    single_bit_sql = _TILE_BITSETS.single(f"{index_col} % {_TILE_BITSETS.capacity}")
    tiled = df.selectExpr(
        key,
        f"{index_col} div {_TILE_BITSETS.capacity} AS tile",
        f"{single_bit_sql} AS bits",
    )
    return _union_bitsets(tiled, key)


def _union_bitsets(bitsets: DataFrame, key: str) -> ScratchTable:
    return save(
        bitsets.groupBy(key, "tile").agg(
            expr(f"{_TILE_BITSETS.union_agg('bits')} AS bits")
        )
    )


def _rename_and_maybe_broadcast(bitsets: ScratchTable, *column_names: str) -> DataFrame:
    return broadcast_if_small(
        bitsets.rows.toDF(*column_names), bitsets.n_rows * _TILE_BITSETS.n_words
    )


def _salted_join(df: DataFrame, bitsets: ScratchTable, key: str) -> DataFrame:
    """Join each row to all tiles of its key's bitset, salting keys with many output rows."""
    df = materialize(df)
    key_counts = sum_by_key(
        [key],
        df.selectExpr(key, "1 AS n"),
        bitsets.rows.selectExpr(key, "1 AS n_tiles"),
    )
    hot_keys = HotKeys.from_counts(key_counts.selectExpr(key, "n * n_tiles"))
    return hot_keys.join(df, bitsets.rows, key)


class _Cohorts:
    """Implicit representation of large-group edges. All other edges are *residual* (loose) edges.

    Members of a cohort have consecutive indices (``place``), and the lowest is the cohort's id.
    """

    def __init__(self, large_memberships: DataFrame):
        # XOR the hashes into a 128-bit digest of each vertex's groups to avoid collecting them.
        digest_halves = [f"hex(bit_xor(xxhash64({seed}, group_id)))" for seed in (1, 2)]
        digests = large_memberships.groupBy("id").agg(
            expr("max(struct(group_size, group_id)) AS largest"),
            expr(f"concat_ws('-', {', '.join(digest_halves)}) AS digest"),
        )
        ranked = global_rank(digests, ["largest", "digest", "id"], "place")
        self._sizes = materialize(
            ranked.groupBy("digest").agg(
                expr("min(place) AS cohort"), expr("count(1) AS size")
            )
        )
        hot_digests = HotKeys.from_counts(self._sizes.select("digest", "size"))
        self._of_vertex = materialize(
            hot_digests.join(ranked, self._sizes, "digest").select(
                "id", "place", "cohort"
            )
        )
        indexed_memberships = materialize(large_memberships.join(self._of_vertex, "id"))
        group_bitsets = _build_bitsets(indexed_memberships, "group_id", "place")
        cohort_groups = indexed_memberships.filter("place = cohort").select(
            "group_id", "cohort"
        )
        self._reach = _union_bitsets(
            _salted_join(cohort_groups, group_bitsets, "group_id"), "cohort"
        )

    def edges_outside(self, graph: Graph) -> DataFrame:
        """Return the edges of ``graph`` whose endpoints do not share a large group."""
        covered_edges = (
            graph.edges_with(self._of_vertex)
            .withColumn("tile", expr(f"high_place div {_TILE_BITSETS.capacity}"))
            .join(
                _rename_and_maybe_broadcast(self._reach, "low_cohort", "tile", "bits"),
                ["low_cohort", "tile"],
            )
            .filter(_TILE_BITSETS.contains("bits", "high_place"))
        )
        return graph.edges.join(covered_edges, ["low_id", "high_id"], "left_anti")

    def counters(self, residual_graph: Graph, targets: DataFrame) -> list[DataFrame]:
        """Return partial counts for ``targets``, covering all triangles with a large-group edge."""
        arcs = materialize(residual_graph.arcs_with(self._of_vertex))
        neighbor_bitsets = _build_bitsets(arcs, "id", "neighbor_place")
        return [
            self._inside_reach(self._of_vertex.join(targets, "id"), neighbor_bitsets),
            self._with_one_loose_side(arcs.join(targets, "id")),
            self._with_two_loose_sides(arcs, neighbor_bitsets),
        ]

    def _inside_reach(
        self, vertices: DataFrame, neighbor_bitsets: ScratchTable
    ) -> DataFrame:
        """Count the neighbours in each vertex's reach and the closed pairs among them.

        A pair can be closed by either a large-group edge or a residual edge.
        """
        target_reach = save(self._reach.rows.join(vertices, "cohort", "left_semi"))
        grouped_by_tile = self._sizes.groupBy(
            expr(f"cohort div {_TILE_BITSETS.capacity} AS part")
        )
        cohorts_by_tile = save(
            grouped_by_tile.agg(expr("collect_list(cohort) AS others"))
        )
        adjacency_bitsets = save(
            self._reach.rows.join(self._sizes, "cohort")
            .select("cohort", "tile", "bits", "size")
            .union(
                neighbor_bitsets.rows.join(self._of_vertex, "id").selectExpr(
                    "cohort", "tile", "bits", "1L"
                )
            )
        )
        pair_counts = (
            _salted_join(
                target_reach.rows.toDF("cohort", "part", "reached"),
                target_reach,
                "cohort",
            )
            .repartition(
                shuffle_partitions(vertices.sparkSession), "cohort", "part", "tile"
            )
            .join(
                broadcast_if_small(
                    cohorts_by_tile.rows,
                    cohorts_by_tile.n_rows * _TILE_BITSETS.capacity,
                ),
                "part",
            )
            .selectExpr("cohort", "tile", "bits", "reached", "explode(others) AS other")
            .filter(_TILE_BITSETS.contains("reached", "other"))
            .join(
                _rename_and_maybe_broadcast(
                    adjacency_bitsets, "other", "tile", "linked", "size"
                ),
                ["other", "tile"],
            )
            .selectExpr(
                "cohort", f"size * {_TILE_BITSETS.size('bits', 'linked')} AS n_pairs"
            )
        )
        reach_sizes = target_reach.rows.selectExpr(
            "cohort", f"{_TILE_BITSETS.size('bits')} AS n"
        )
        # Exclude the n self-pairs and the 2(n - 1) pairs that contain the target vertex itself.
        totals = materialize(sum_by_key(["cohort"], pair_counts, reach_sizes))
        return vertices.join(totals, "cohort").selectExpr(
            "id", "n - 1 AS n_neighbors", "n_pairs - 3 * n + 2 AS n_closed"
        )

    def _shared(self, pairs: DataFrame, bitsets: ScratchTable, key: str) -> DataFrame:
        """Count as ``n_shared`` the bits set in both the key's bitset and the neighbour's reach."""
        distinct_pairs = pairs.select(key, "neighbor_cohort").distinct()
        return materialize(
            _salted_join(distinct_pairs, bitsets, key)
            .join(
                _rename_and_maybe_broadcast(
                    self._reach, "neighbor_cohort", "tile", "far"
                ),
                ["neighbor_cohort", "tile"],
            )
            .groupBy(key, "neighbor_cohort")
            .agg(expr(f"sum({_TILE_BITSETS.size('bits', 'far')}) AS n_shared"))
        )

    def _with_one_loose_side(self, arcs: DataFrame) -> DataFrame:
        """Count closed pairs from a residual edge and a vertex in the reach of both endpoints."""
        cohort_arcs = arcs.join(self._of_vertex, "id")
        shared_counts = self._shared(cohort_arcs, self._reach, "cohort")
        arcs_with_counts = cohort_arcs.join(
            shared_counts, ["cohort", "neighbor_cohort"]
        )
        return arcs_with_counts.selectExpr("id", "2 * n_shared AS n_closed")

    def _with_two_loose_sides(
        self, arcs: DataFrame, neighbor_bitsets: ScratchTable
    ) -> DataFrame:
        """Count closed pairs from triangles with two residual edges and one large-group edge."""
        return arcs.join(
            self._shared(arcs, neighbor_bitsets, "id"), ["id", "neighbor_cohort"]
        ).selectExpr(
            "stack(2, id, n_shared - 1, neighbor, 2 * (n_shared - 1)) AS (id, n_closed)"
        )
