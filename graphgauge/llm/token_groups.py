"""The token-group matrix, an exact index for set similarity (Li, Yu and Koudas, 2021).

Similar sets are grouped, and each group stores the union of its members' tokens. A query's overlap
with that union is an upper bound on its overlap with any member, so a group is verified only if the
bound allows a match. The matrix is stored sparsely, as one cell per token and group.

Each matrix row is a token's posting list. The short rows of rare tokens are read in full and their
hits counted per query. The long rows of common tokens are probed only by sets that have too few
rare tokens to filter on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from graphgauge.llm import arrays
from graphgauge.llm.documents import save_coalesced
from graphgauge.llm.shingles import SimilarityConfig
from graphgauge.llm.tasks import map_rows, iter_rows, rebatch_by_key
from graphgauge.plans.broadcast import broadcast_if_small
from graphgauge.plans.scratch import ScratchTable, save
from graphgauge.plans.skew import shuffle_partitions

# Soft limits on the size of a block. Groups are formed within a block.
_MAX_BLOCK_SETS = 256
_MAX_BLOCK_TOKENS = 1 << 18
# A token is rare if it occurs in at most this many groups.
_SHORT_ROW_LENGTH = 64
# A task holds one bucket (``shelf``) of groups in memory while streaming that bucket's queries.
_TOKENS_PER_TILE = 1 << 20
_QUERIES_PER_TILE = 256

_GROUP_SCHEMA = "group_id long, members array<long>, sizes array<long>, tokens array<long>, holds binary"
_CELLS_SCHEMA = "rare array<long>, common array<struct<token long, reach long>>"
_COLUMN_SCHEMA = (
    f"group_id long, n_members long, smallest long, largest long, {_CELLS_SCHEMA}, "
    f"queries array<struct<set_id long, size long, least_hits int, {_CELLS_SCHEMA}>>"
)
_LINK_SCHEMA = "set_id long, group_id long, partner long, similarity double"


class TokenGroupMatrix:
    """Similarity index over a materialized table of distinct sets ``set_id, tokens, sketch``.

    A group's ID is the ``set_id`` of its leader, which matches every other member.
    """

    def __init__(self, sets: ScratchTable, similarity: SimilarityConfig):
        self._sets = sets.rows
        self._similarity = similarity
        blocks = (
            _assign_blocks(sets)
            .repartition("block")
            .sortWithinPartitions("block", "set_id")
        )
        grouped = map_rows(
            blocks, partial(_build_groups, similarity=similarity), _GROUP_SCHEMA
        )
        group_table = save(grouped, cells=F.sum(F.size("tokens")))
        self._groups = groups = group_table.rows
        self.n_cells: int = group_table.measured["cells"] or 0
        self.membership = groups.selectExpr("explode(members) AS set_id", "group_id")

        cells = groups.selectExpr("group_id", "explode(tokens) AS token")
        token_counts = cells.groupBy("token").agg(expr("count(1) AS n"))
        shared_tokens = save_coalesced(token_counts.filter("n > 1"), self.n_cells)
        row_lengths = (
            cells.join(shared_tokens.rows, "token")
            .groupBy("group_id")
            .agg(expr("collect_list(struct(token, n)) AS found"))
            .selectExpr("group_id", "found.token AS shared", "found.n AS row_lengths")
        )
        build_columns = partial(_build_matrix_columns, similarity=similarity)
        columns = save(
            map_rows(
                groups.join(row_lengths, "group_id"), build_columns, _COLUMN_SCHEMA
            ),
            n_probing=expr(
                "count_if(exists(queries, query -> size(query.common) > 0))"
            ),
        )
        self._columns = columns.rows
        self.needs_long_rows: bool = columns.measured["n_probing"] > 0

    def short_row_candidates(self) -> DataFrame:
        """Return ``set_id, group_id`` candidates that share enough rare tokens to allow a match.

        As in ``long_row_candidates``, a set only searches for matches that are at least as large.
        """
        postings = (
            self._columns.selectExpr("group_id", "explode(rare) AS token")
            .groupBy("token")
            .agg(expr("collect_list(group_id) AS row"))
        )
        min_hits_filter = (
            "filter(hits, (g, at) -> g <> own AND g = get(hits, at + least_hits - 1))"
        )
        return (
            self._columns.selectExpr("group_id AS own", "inline(queries)")
            .selectExpr("own", "set_id", "least_hits", "explode(rare) AS token")
            .join(postings.hint("merge"), "token")
            .groupBy("own", "set_id", "least_hits")
            .agg(expr("sort_array(flatten(collect_list(row))) AS hits"))
            .selectExpr(
                "set_id", f"explode(array_distinct({min_hits_filter})) AS group_id"
            )
        )

    def shortcuts(self) -> DataFrame:
        """Return ``set_id, group_id`` pairing each leader with the largest group in its long rows.

        These few candidates connect most of a large cluster of near-duplicates.
        """
        cells = self._columns.selectExpr(
            "group_id", "n_members", "explode(common.token) AS token"
        )
        largest_groups = cells.groupBy("token").agg(
            expr("max(struct(n_members, group_id)) AS largest")
        )
        return (
            cells.join(save_coalesced(largest_groups, self.n_cells).rows, "token")
            .groupBy(col("group_id").alias("set_id"))
            .agg(expr("max(largest).group_id AS group_id"))
            .filter("set_id <> group_id")
        )

    def long_row_candidates(self, labels: DataFrame | None = None) -> DataFrame:
        """Return ``set_id, group_id`` candidates for matches that share no rare token.

        Groups with the same label in ``labels(group_id, label)`` are already connected. Their pairs
        are never enumerated, so a row that lies within one component takes linear time.
        """
        columns = self._columns.withColumn("label", col("group_id"))
        if labels is not None:
            labelled = self._columns.filter("size(common) > 0").join(
                labels, "group_id", "left"
            )
            labelled = labelled.withColumn("label", coalesce("label", "group_id"))
            columns = save_coalesced(labelled, self.n_cells).rows
        cells = columns.selectExpr(
            "group_id", "label", "smallest", "largest", "inline(common)"
        )
        component_bounds = cells.groupBy("token", "label").agg(
            expr("min(smallest) AS smallest"),
            expr("max(largest) AS largest"),
            expr("max(reach) AS reach"),
        )
        probes = columns.selectExpr("label AS own", "inline(queries)").selectExpr(
            "own", "set_id", "size", "inline(common) AS (token, own_reach)"
        )
        size_filter = "size <= least(largest, reach) AND smallest <= own_reach"
        return (
            probes.join(component_bounds, "token")
            .filter(f"label <> own AND {size_filter}")
            .select(*probes.columns, "label")
            .join(cells, ["token", "label"])
            .filter(size_filter)
            .select("set_id", "group_id")
            .distinct()
        )

    def open(self, candidates: DataFrame, best_only: bool) -> DataFrame:
        """Verify candidates and return their matches as ``set_id, group_id, partner, similarity``.

        With ``best_only``, return only the best match for each candidate.
        """
        n_buckets = max(
            shuffle_partitions(candidates.sparkSession),
            self.n_cells // _TOKENS_PER_TILE,
        )
        bucket = pmod(F.hash("group_id"), lit(n_buckets))
        bucketed = save_coalesced(candidates.withColumn("shelf", bucket), self.n_cells)
        # Salt hot buckets: replicate their groups across several tiles and split the queries.
        tile_counts = bucketed.rows.groupBy("shelf").agg(
            expr(f"ceil(count(1) / {_QUERIES_PER_TILE}) AS n_tiles")
        )
        tiled = bucketed.rows.join(
            broadcast_if_small(tile_counts, n_buckets), "shelf"
        ).withColumn("tile", expr("xxhash64(shelf, pmod(xxhash64(set_id), n_tiles))"))
        groups = (
            tiled.select("tile", "group_id").distinct().join(self._groups, "group_id")
        )
        queries = (
            tiled.groupBy("tile", "set_id")
            .agg(expr("collect_list(group_id) AS wanted"))
            .join(self._sets.select("set_id", "tokens"), "set_id")
        )
        tile_rows = (
            groups.unionByName(queries, allowMissingColumns=True)
            .repartition("tile")
            .sortWithinPartitions("tile", asc_nulls_first("set_id"))
        )
        verify = partial(
            _verify_candidate_groups, similarity=self._similarity, best_only=best_only
        )
        return map_rows(tile_rows, verify, _LINK_SCHEMA)


def _assign_blocks(sets: ScratchTable) -> DataFrame:
    """Assign sets to blocks by sketch, salting sketches that exceed the block size limits."""
    load_factor = f"greatest(count(1) / {_MAX_BLOCK_SETS}, sum(size(tokens)) / {_MAX_BLOCK_TOKENS})"
    block_counts = sets.rows.groupBy("sketch").agg(expr(f"ceil({load_factor}) AS n"))
    oversized = save_coalesced(block_counts.filter("n > 1"), sets.n_rows)
    with_counts = sets.rows.join(
        broadcast_if_small(oversized.rows, oversized.n_rows), "sketch", "left"
    )
    block = xxhash64("sketch", pmod(xxhash64("set_id"), "n"))
    return with_counts.select(block.alias("block"), "set_id", "tokens")


def _build_groups(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[dict]:
    """Greedily cluster the sets in each block into groups.

    The unassigned set with the highest mean token frequency becomes a leader, and every unassigned
    set that matches it joins its group.
    """
    for batch in rebatch_by_key(batches, "block"):
        all_ids = batch["set_id"].to_numpy()
        all_tokens, bounds = arrays.from_lists(batch["tokens"])
        for start, end in pairwise(
            [*arrays.run_starts(batch["block"].to_numpy()), len(batch)]
        ):
            ids = all_ids[start:end]
            sizes = np.diff(bounds[start : end + 1])
            tokens, rows, counts = np.unique(
                all_tokens[bounds[start] : bounds[end]],
                return_inverse=True,
                return_counts=True,
            )
            offsets = arrays.lengths_to_offsets(sizes)
            membership = np.zeros((len(tokens), len(ids)), bool)
            membership[rows, arrays.parent_indices(offsets)] = True
            unassigned = np.argsort(
                -arrays.list_sums(counts[rows], offsets) / sizes, kind="stable"
            )
            while len(unassigned):
                leader = unassigned[0]
                overlaps = membership[rows[offsets[leader] : offsets[leader + 1]]].sum(
                    axis=0
                )[unassigned]
                is_match = sizes[unassigned] <= similarity.reach(
                    overlaps, sizes[leader]
                )
                members = unassigned[is_match]
                unassigned = unassigned[~is_match]
                group_membership = membership[:, members]
                in_union = group_membership.any(axis=1)
                yield {
                    "group_id": ids[leader],
                    "members": ids[members],
                    "sizes": sizes[members],
                    "tokens": tokens[in_union],
                    "holds": np.packbits(group_membership[in_union], axis=1).tobytes(),
                }


def _token_membership(group: dict, token_indices: np.ndarray) -> np.ndarray:
    """Return a boolean token-by-member matrix for the given indices into a group's token union."""
    packed = np.frombuffer(group["holds"], np.uint8).reshape(len(group["tokens"]), -1)
    return np.unpackbits(
        packed[token_indices], axis=1, count=len(group["members"])
    ).view(bool)


def _build_matrix_columns(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[dict]:
    """Sort each group's shared tokens by frequency, rarest first, and apply prefix filtering.

    If a token is the rarest that two sets share, their overlap is at most the length of either
    suffix starting at that token. This bounds the size of a match, stored as the cell's ``reach``.
    """
    for group in iter_rows(batches):
        tokens = group["shared"][np.lexsort((group["shared"], group["row_lengths"]))]
        membership = _token_membership(group, np.searchsorted(group["tokens"], tokens))
        sizes = group["sizes"]
        n_shared = membership.sum(axis=0)
        min_overlap = similarity.least_overlap_upward(sizes)
        if (n_shared < similarity.least_overlap(sizes)).all():
            continue
        n_rare = np.count_nonzero(group["row_lengths"] <= _SHORT_ROW_LENGTH)
        rare, common = tokens[:n_rare], tokens[n_rare:]
        queries = []
        max_reach = np.zeros(len(common), np.int64)
        for member, size in enumerate(sizes.tolist()):
            common_indices = np.flatnonzero(membership[n_rare:, member])
            suffix_lengths = np.arange(
                len(common_indices), similarity.least_overlap(size) - 1, -1
            )
            prefix = common_indices[: len(suffix_lengths)]
            reaches = similarity.reach(suffix_lengths, size)
            max_reach[prefix] = np.maximum(max_reach[prefix], reaches)
            if n_shared[member] >= min_overlap[member]:
                probes = list(
                    zip(common[prefix].tolist(), reaches[reaches >= size].tolist())
                )
                min_hits = max(1, int(min_overlap[member]) - len(common_indices))
                member_rare = rare[membership[:n_rare, member]]
                queries.append(
                    (group["members"][member], size, min_hits, member_rare, probes)
                )
        yield {
            "group_id": group["group_id"],
            "n_members": len(sizes),
            "smallest": sizes.min(),
            "largest": sizes.max(),
            "rare": rare,
            "common": list(
                zip(common[max_reach > 0].tolist(), max_reach[max_reach > 0].tolist())
            ),
            "queries": queries,
        }


def _verify_candidate_groups(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, best_only: bool
) -> Iterator[dict]:
    tile, groups_by_id = None, {}
    for row in iter_rows(batches):
        if row["tile"] != tile:
            tile, groups_by_id = row["tile"], {}
        if row["set_id"] is None:
            groups_by_id[row["group_id"]] = row
            continue
        tokens, size = row["tokens"], len(row["tokens"])
        for group in map(groups_by_id.get, row["wanted"].tolist()):
            union, sizes = group["tokens"], group["sizes"]
            token_indices = np.searchsorted(union[:-1], tokens)
            token_indices = token_indices[union[token_indices] == tokens]
            if sizes.min() > similarity.reach(len(token_indices), size):
                continue
            overlaps = _token_membership(group, token_indices).sum(axis=0)
            scores = overlaps / (size + sizes - overlaps)
            matches = np.flatnonzero(sizes <= similarity.reach(overlaps, size))
            for member in matches[
                np.argsort(-scores[matches])[: 1 if best_only else None]
            ]:
                yield {
                    "set_id": row["set_id"],
                    "group_id": group["group_id"],
                    "partner": group["members"][member],
                    "similarity": scores[member],
                }
