"""I-Match fingerprints with randomized lexicons (Kołcz, Chowdhury and Alspector, 2004).

Very common and very rare terms carry little information, so the lexicon holds mid-frequency terms.
A text's first signature is a hash of its distinct lexicon terms. A single changed term would alter
it, so additional signatures use random subsets of the lexicon, from nearly all of it down to a
small fraction. Near-duplicates match on most signatures, and partially overlapping texts on a few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    col,
    count_if,
    expr,
    lit,
    md5,
    split,
    struct,
    unhex,
    when,
    zip_with,
)

from graphgauge.llm import arrays
from graphgauge.llm.documents import text_or_empty, unused_column_name
from graphgauge.llm.tasks import (
    freeing_shuffles,
    map_batches,
    make_text_udf,
    iter_text_slices,
)
from graphgauge.plans.broadcast import can_broadcast
from graphgauge.plans.scratch import materialize, save

# Fraction of the lexicon used by each signature; it halves every five signatures.
LEXICON_FRACTIONS = 2.0 ** (-np.arange(48) / 5)
# A text with fewer lexicon terms than this is fingerprinted using all of its terms.
MIN_TERMS = 5

# In a sorted array, this many terms use as much memory as one row of a broadcast join.
_TERMS_PER_ROW = 8
_EMPTY_SIGNATURE = "0" * 16
_LEXICON_MULTIPLIERS = arrays.mix64(
    np.arange(1, len(LEXICON_FRACTIONS) + 1, dtype=np.uint64)
) | np.uint64(1)
_LEXICON_THRESHOLDS = np.array(
    [int(fraction * 2**64) - 1 for fraction in LEXICON_FRACTIONS], np.uint64
)
# Terms are runs of ASCII alphanumeric and non-ASCII characters.
_IS_TERM_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])


class Lexicon:
    """The corpus terms whose normalized inverse document frequency lies within ``idf_range``.

    Normalized IDF is ``ln(n / df) / ln(n)`` for a term in ``df`` of the ``n`` distinct texts, so
    duplicates of a text cannot push its terms out of range. An empty table yields an empty lexicon.
    """

    def __init__(self, docs: DataFrame, idf_range: tuple[float, float] = (0.2, 0.8)):
        if not 0 <= idf_range[0] <= idf_range[1] <= 1:
            raise ValueError("the band must be an interval between 0 and 1")
        spark = docs.sparkSession
        with freeing_shuffles(spark):
            texts, n_texts = _deduplicate_texts(docs)
            table = save(
                map_batches(texts, _count_terms, "term long, n long")
                .groupBy("term")
                .agg(expr("sum(n) AS n"))
                .filter(
                    col("n").between(
                        n_texts ** (1 - idf_range[1]), n_texts ** (1 - idf_range[0])
                    )
                )
                .select("term")
            )
        self.terms = table.rows
        self.n_terms = table.n_rows
        self._shared = None
        if can_broadcast(spark, table.n_rows // _TERMS_PER_ROW):
            sorted_terms = np.sort(table.rows.toArrow()["term"].to_numpy())
            self._shared = spark.sparkContext.broadcast(sorted_terms)

    def fingerprint(self, docs: DataFrame, **extra_columns: str) -> DataFrame:
        """Add ``fingerprint``: the signatures of the full ``text`` as hyphen-separated hex.

        Each keyword argument maps an additional output column to the text column to fingerprint.

        ASCII case, ASCII punctuation, term order and term repetition are ignored. A text without
        terms is hashed by its bytes, and null is treated as an empty string. Identical texts get
        identical fingerprints. Other columns pass through unless they are overwritten. A lexicon
        that is too large to broadcast is joined instead, with the same result.
        """
        columns = {"fingerprint": "text", **extra_columns}
        broadcast_terms = self._shared
        if broadcast_terms is None:
            for output_col, text_col in columns.items():
                docs = self._sign_by_join(docs, text_col, output_col)
            return docs
        signature_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: _compute_signatures(texts, broadcast_terms.value),
            "string",
        )
        return docs.withColumns(
            {
                output_col: signature_udf(text_col)
                for output_col, text_col in columns.items()
            }
        )

    def _sign_by_join(
        self, docs: DataFrame, text_col: str, output_col: str
    ) -> DataFrame:
        spark = docs.sparkSession
        terms_udf = make_text_udf(
            spark, lambda texts: arrays.to_lists(*_hash_terms(texts)), "array<long>"
        )
        signature_udf = make_text_udf(
            spark,
            lambda texts, doc_terms: _compute_signatures(
                texts, np.unique(arrays.from_lists(doc_terms)[0])
            ),
            "string",
        )
        temp_col = unused_column_name(docs)
        digest = unhex(md5(text_col))
        matched_terms = materialize(
            docs.select(digest.alias("digest"), terms_udf(text_col).alias("terms"))
            .selectExpr("digest", "explode(terms) AS term")
            .join(self.terms, "term", "left_semi")
            .groupBy("digest")
            .agg(expr("collect_set(term) AS terms"))
        ).select(struct("*").alias(temp_col))
        joined = docs.join(matched_terms, digest == col(temp_col)["digest"], "left")
        return joined.withColumn(
            output_col, signature_udf(text_col, col(temp_col)["terms"])
        ).drop(temp_col)


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring those that are empty in both texts."""
    matches = zip_with(
        split(left, "-"),
        split(right, "-"),
        lambda a, b: when(
            (a != _EMPTY_SIGNATURE) | (b != _EMPTY_SIGNATURE), (a == b).cast("int")
        ),
    )
    return aggregate(
        array_compact(matches),
        array(lit(0), lit(0)),
        lambda acc, is_match: array(acc[0] + is_match, acc[1] + 1),
        lambda acc: acc[0] / acc[1],
    )


def _deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts and their count. If few are duplicated, only those are shuffled."""
    texts = docs.select(text_or_empty().alias("text"))
    digest = unhex(md5("text"))
    digests = save(
        texts.groupBy(digest.alias("digest")).agg(expr("count(1) > 1 AS is_copied")),
        n_copied=count_if("is_copied"),
    )
    if not can_broadcast(docs.sparkSession, digests.measured["n_copied"] or 0):
        return texts.distinct(), digests.n_rows
    duplicate_digests = broadcast(digests.rows.filter("is_copied"))
    condition = digest == col("digest")
    unique_texts, duplicate_texts = (
        texts.join(duplicate_digests, condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_texts.union(duplicate_texts.distinct()), digests.n_rows


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct terms, and their offsets."""
    data, offsets = arrays.from_binary(texts)
    starts, lengths = arrays.find_true_runs(_IS_TERM_BYTE.take(data), offsets)
    hashes = arrays.hash_spans(arrays.ascii_lower(data), starts, lengths)
    return arrays.sort_and_deduplicate(
        hashes.view(np.int64), np.searchsorted(starts, offsets)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        term_hashes = [
            _hash_terms(batch["text"][text_slice])[0]
            for text_slice in iter_text_slices(batch["text"])
        ]
        terms, counts = np.unique(np.concatenate(term_hashes), return_counts=True)
        yield pa.record_batch({"term": terms, "n": counts})


def _compute_signatures(texts: pa.Array, lexicon: np.ndarray) -> pa.Array:
    terms, offsets = _hash_terms(texts)
    unique_terms, inverse = np.unique(terms, return_inverse=True)
    match_counts = np.searchsorted(lexicon, unique_terms, "right") - np.searchsorted(
        lexicon, unique_terms
    )
    in_lexicon = match_counts[inverse]
    below_min_terms = arrays.list_sums(in_lexicon, offsets) < MIN_TERMS
    selected = np.flatnonzero(
        (in_lexicon > 0) | np.repeat(below_min_terms, np.diff(offsets))
    )
    terms = terms[selected].view(np.uint64)
    offsets = np.searchsorted(selected, offsets)

    # Terms are already hashed, so their sum identifies the set. mix64 keeps an empty sum at 0.
    sums = np.empty((len(texts), len(LEXICON_FRACTIONS)), np.uint64)
    for subset, (multiplier, threshold) in enumerate(
        zip(_LEXICON_MULTIPLIERS, _LEXICON_THRESHOLDS)
    ):
        sums[:, subset] = arrays.list_sums(
            terms * (terms * multiplier <= threshold), offsets
        )
    rows_without_terms = np.flatnonzero(np.diff(offsets) == 0)
    data, byte_offsets = arrays.from_binary(texts.take(rows_without_terms))
    sums[rows_without_terms, 0] = arrays.hash_spans(
        data, byte_offsets[:-1], np.diff(byte_offsets)
    )
    signatures = arrays.mix64(sums).astype(">u8")
    return pa.array([row.tobytes().hex("-", 8) for row in signatures], pa.string())
