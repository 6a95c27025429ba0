"""Sparse TF-IDF vectorization of texts using hashed character n-grams."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from graphgauge.llm import arrays
from graphgauge.llm.tasks import map_batches, iter_text_slices

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
LONGEST_NGRAM = 3
# A slice of this size has few enough rows to pack a row index and a feature index into 32 bits.
NGRAM_PORTION_BYTES = 1 << 17

_MULTIPLIER = np.uint32(0x9E3779B1)


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build a letter mask and a code point table that maps digits and punctuation to spaces."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    # Outside these Unicode blocks, non-letters are often vowel signs that distinguish languages.
    is_common = (code_points < 0x300) | (code_points >= 0x2000) & (code_points < 0x2C00)
    return is_letter, np.where(is_common & ~is_letter, np.uint32(ord(" ")), code_points)


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct features, counts and offsets. Texts without letters have none."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.fill_null("")), " ", ""
    )
    code_points = np.frombuffer(
        str(arrays.from_binary(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    char_offsets = arrays.lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    is_letter, normalization_table = _build_char_tables()
    has_letter = np.logical_or.reduceat(is_letter.take(code_points), char_offsets[:-1])
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(char_offsets)
    )

    keys = np.zeros(0, np.uint32)
    counts = np.zeros(0, np.int64)
    for start in range(0, len(code_points), NGRAM_PORTION_BYTES):
        chunk = slice(start, start + NGRAM_PORTION_BYTES + LONGEST_NGRAM - 1)
        new_keys = _ngram_keys(
            normalization_table.take(code_points[chunk]), row_bits[chunk]
        )
        run_starts = arrays.run_starts(new_keys)
        new_keys, new_counts = new_keys[run_starts], np.diff(
            run_starts, append=len(new_keys)
        )
        if start:
            new_keys, inverse = np.unique(
                np.concatenate([keys, new_keys]), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
        keys, counts = new_keys, new_counts
    if not has_letter.all():
        keep_mask = has_letter[keys >> FEATURE_BITS]
        keys, counts = keys[keep_mask], counts[keep_mask]
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    )
    return (keys & (N_FEATURES - 1)).astype(np.int64), counts, offsets


def _ngram_keys(code_points: np.ndarray, row_bits: np.ndarray) -> np.ndarray:
    """Return the sorted, packed (row, feature) keys of the n-grams that start in one chunk."""
    hashes = np.zeros(len(code_points), np.uint32)
    keys = []
    for offset in range(min(LONGEST_NGRAM, len(code_points))):
        size = min(len(code_points) - offset, NGRAM_PORTION_BYTES)
        hashes = (hashes[:size] + code_points[offset : offset + size]) * _MULTIPLIER
        within_text = row_bits[:size] == row_bits[offset : offset + size]
        keys.append((row_bits[:size] | hashes >> (32 - FEATURE_BITS))[within_text])
    return np.sort(np.concatenate(keys))


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute each feature's smoothed inverse document frequency over all texts with a letter."""

    def count_doc_frequencies(batches):
        # The extra last element holds the document count.
        frequencies = np.zeros(N_FEATURES + 1, np.int64)
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], NGRAM_PORTION_BYTES):
                features, _, offsets = count_ngrams(batch["text"][text_slice])
                np.add.at(frequencies, features, 1)
                frequencies[-1] += np.count_nonzero(np.diff(offsets))
        nonzero = np.flatnonzero(frequencies)
        yield pa.record_batch({"feature": nonzero, "n": frequencies[nonzero]})

    partial_counts = map_batches(
        docs.select("text"), count_doc_frequencies, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(expr("sum(n) AS n")).toArrow()
    frequencies = np.zeros(N_FEATURES + 1)
    frequencies[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def vectorize(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return features, values and offsets of L2-normalized TF-IDF vectors with sublinear TF."""
    features, counts, offsets = count_ngrams(texts)
    values = (1 + np.log(counts.astype(np.float32))) * idf[features]
    norms = np.sqrt(arrays.list_sums(values * values, offsets))
    return features, values / np.repeat(norms, np.diff(offsets)), offsets
