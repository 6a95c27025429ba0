"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets are collapsed into one. A prefix filter then prunes sets with
too many unique shingles to match any other set. The remaining sets go into a token-group matrix,
which finds the similar pairs. Groups and candidate lists are never truncated.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    monotonically_increasing_id,
    struct,
)

from graphgauge.llm.documents import (
    KEY_COLUMNS,
    join_as_struct,
    key_columns,
    save_coalesced,
    unused_column_name,
)
from graphgauge.llm.shingles import SimilarityConfig
from graphgauge.llm.tasks import freeing_shuffles, make_text_udf
from graphgauge.llm.token_groups import TokenGroupMatrix
from graphgauge.operators.components import component_labels
from graphgauge.operators.graph import Graph, simple_edges
from graphgauge.plans.broadcast import broadcast_if_small
from graphgauge.plans.scratch import ScratchTable, save, scratch_scope


class JaccardJoin:
    """A similarity self-join over a table of documents.

    A null text, or one without words, has an empty shingle set and matches nothing. Rows with the
    same id and text are duplicates of one document. Null ids sort last, and a hash of the text
    breaks ties between equal ids. Other columns are ignored or passed through, and an empty table
    yields empty results.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ):
        self._docs, self._similarity = docs, similarity
        spark = docs.sparkSession
        schema = "size long, digest binary, prefix array<long>, most_private long"
        summary = make_text_udf(spark, similarity.summaries, schema)("text").alias(
            "set"
        )
        fallback_digest = "cast(concat(doc, ':', version) AS binary)"
        with freeing_shuffles(spark):
            table = save(
                docs.select("doc_id", *key_columns(), summary)
                .select(
                    "doc_id",
                    *KEY_COLUMNS,
                    "set.*",
                    monotonically_increasing_id().alias("row_id"),
                )
                .withColumn("digest", expr(f"if(size > 0, digest, {fallback_digest})"))
            )
            self._rows = table.rows
            self._n_rows = table.n_rows
            sets = self._rows.groupBy("digest", "size", "most_private").agg(
                expr("min(row_id) AS set_id"),
                F.min(struct(*KEY_COLUMNS, "doc_id")).alias("first"),
            )
            self._sets = save_coalesced(sets, self._n_rows).rows
            self._matrix = TokenGroupMatrix(self._linkable_sets(), similarity)

    def _linkable_sets(self) -> ScratchTable:
        unique_token_counts = (
            self._rows.groupBy("digest")
            .agg(expr("min(row_id) AS set_id"), expr("first(prefix) AS prefix"))
            .selectExpr("set_id", "explode(prefix) AS token")
            .groupBy("token")
            .agg(expr("min(set_id) AS set_id"), expr("count(1) AS n_sets"))
            .filter("n_sets = 1")
            .groupBy("set_id")
            .agg(expr("count(1) AS n_private"))
        )
        candidate_sets = save_coalesced(
            self._sets.join(unique_token_counts, "set_id", "left")
            .filter("size > 0 AND coalesce(n_private, 0) <= most_private")
            .select("set_id", "first.doc", "first.version"),
            self._n_rows,
        )
        texts = (
            self._docs.select(*key_columns(), "text")
            .join(
                broadcast_if_small(candidate_sets.rows, candidate_sets.n_rows),
                KEY_COLUMNS,
            )
            .dropDuplicates(["set_id"])
        )
        schema = "tokens array<long>, sketch long"
        sketch_udf = make_text_udf(
            texts.sparkSession, self._similarity.sketched_sets, schema
        )
        sets = texts.select("set_id", sketch_udf("text").alias("set"))
        return save(sets.select("set_id", "set.*"))

    def _group_labels(self) -> DataFrame:
        """Return ``group_id, label`` for each group that is connected to another group."""
        matrix = self._matrix

        def find_edges(candidates: DataFrame) -> ScratchTable:
            source_groups = matrix.membership.withColumnRenamed("group_id", "own")
            matches = matrix.open(candidates, best_only=True).join(
                source_groups, "set_id"
            )
            return save_coalesced(
                simple_edges(matches, "own", "group_id"), matrix.n_cells
            )

        def label_components(edges: DataFrame) -> DataFrame:
            return component_labels(Graph(edges)).toDF("group_id", "label")

        if not matrix.needs_long_rows:
            return label_components(find_edges(matrix.short_row_candidates()).rows)
        initial_edges = find_edges(
            matrix.short_row_candidates().union(matrix.shortcuts())
        )
        initial_labels = label_components(initial_edges.rows)
        extra_edges = find_edges(matrix.long_row_candidates(initial_labels))
        return (
            label_components(initial_edges.rows.union(extra_edges.rows))
            if extra_edges.n_rows
            else initial_labels
        )

    @cached_property
    def _classes(self) -> DataFrame:
        """All rows, with the key and id of their component's first document as ``head``."""
        with freeing_shuffles(self._docs.sparkSession):
            labeled = save_coalesced(
                self._matrix.membership.join(self._group_labels(), "group_id", "left")
                .join(self._sets, "set_id")
                .selectExpr("digest", "first", "coalesce(label, group_id) AS label"),
                self._n_rows,
            )
            first_docs = labeled.rows.groupBy("label").agg(expr("min(first) AS head"))
            heads = save_coalesced(first_docs, labeled.n_rows)
            joined = labeled.rows.join(
                broadcast_if_small(heads.rows, heads.n_rows), "label"
            )
            all_sets = self._sets.join(
                joined.select("digest", "head"), "digest", "left"
            )
            assignments = save_coalesced(
                all_sets.selectExpr("digest", "coalesce(head, first) AS head"),
                self._n_rows,
            ).rows
        return self._rows.select("doc_id", *KEY_COLUMNS, "size", "digest").join(
            assignments, "digest"
        )

    def components(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id`` for each row.

        ``component_id`` is the smallest id in the row's connected component. The cost is roughly
        linear even for a huge cluster of near-duplicates, because the search skips pairs of
        documents that are already connected.
        """
        return self._classes.selectExpr(
            "doc_id", "size AS n_shingles", "head.doc_id AS component_id"
        )

    def representatives(self) -> DataFrame:
        """Return ``doc_id, representative`` per row: the smallest id with the same shingle set."""
        doc_sets = self._rows.select("doc_id", "digest").join(self._sets, "digest")
        return doc_sets.selectExpr("doc_id", "first.doc_id AS representative")

    def links(self) -> DataFrame:
        """Return ``low_id, high_id, similarity`` for every similar pair of ``representatives``."""
        matrix = self._matrix
        candidates = matrix.short_row_candidates().union(matrix.long_row_candidates())
        pairs = (
            matrix.open(candidates.union(matrix.membership), best_only=False)
            .filter("set_id <> partner")
            .select(
                least("set_id", "partner"), greatest("set_id", "partner"), "similarity"
            )
            .toDF("a", "b", "similarity")
            .distinct()
        )
        for side in "ab":
            pairs = pairs.join(
                self._sets.select("set_id", "first").toDF(side, f"{side}_doc"), side
            )
        return pairs.selectExpr(
            "least(a_doc, b_doc).doc_id AS low_id",
            "greatest(a_doc, b_doc).doc_id AS high_id",
            "similarity",
        )

    def surplus(self) -> ScratchTable:
        """Return the keys of documents that are not first in their component or are repeated."""
        is_head = expr("doc = head.doc AND version = head.version AS leads")
        duplicates = (
            self._classes.groupBy(*KEY_COLUMNS, is_head)
            .count()
            .filter("NOT leads OR count > 1")
        )
        return save_coalesced(duplicates, self._n_rows, n_leading=count_if("leads"))


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``JaccardJoin`` component: its first document, with all columns."""
    with scratch_scope() as scope:
        duplicates = scope.keep(JaccardJoin(docs, similarity).surplus())
    temp_col = unused_column_name(docs)
    flagged = join_as_struct(
        docs, broadcast_if_small(duplicates.rows, duplicates.n_rows), temp_col
    )
    unique_docs = flagged.filter(isnull(temp_col)).drop(temp_col)
    if not duplicates.measured["n_leading"]:
        return unique_docs
    repeated_heads = flagged.filter(col(temp_col)["leads"]).drop(temp_col)
    deduplicated_heads = (
        repeated_heads.select(*key_columns(), struct("*").alias("row"))
        .groupBy(*KEY_COLUMNS)
        .agg(expr("min_by(row, xxhash64(string(row))) AS row"))
    )
    return unique_docs.union(deduplicated_heads.select("row.*"))
