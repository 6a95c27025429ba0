"""Word shingling, and the size, overlap and prefix filters implied by a Jaccard threshold."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from graphgauge.llm import arrays

_MAX_TOKEN_LENGTH = 127
_HASH_BITS = 56
# Extend the minimal prefix, which guarantees one shared token, by one token per this many in the set.
_TOKENS_PER_EXTRA = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their shingle sets have a Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def reach(self, overlap, size):
        """Return the maximum size of a match sharing ``overlap`` tokens with a set of ``size``."""
        return overlap * (100 + self.percent) // self.percent - size

    def least_overlap(self, size):
        """Return the minimum overlap with any matching set, which is also its minimum size."""
        return -(-size * self.percent // 100)

    def least_overlap_upward(self, size):
        """Return the minimum overlap with any matching set of equal or greater size."""
        return -(-size * 2 * self.percent // (100 + self.percent))

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, deduplicated shingle tokens of each text, and their offsets.

        Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer than
        ``shingle_words`` words forms a single shingle. Each token packs a shingle's length and its
        56-bit hash so that long shingles, which tend to be rare, sort first.
        """
        data, offsets = arrays.from_binary(texts)
        starts, lengths = arrays.find_true_runs(~arrays.is_space(data), offsets)
        word_offsets = np.searchsorted(starts, offsets)
        n_words = np.diff(word_offsets)
        padding = self.shingle_words - 1
        # Pad each text with empty words so that no shingle spans two texts.
        text_starts = word_offsets[:-1] + padding * np.arange(len(n_words))
        positions = arrays.concat_ranges(text_starts, n_words)
        n_positions = len(starts) + padding * len(n_words)
        word_hashes, word_lengths = np.zeros((2, n_positions + padding), np.uint64)
        word_hashes[positions] = arrays.hash_spans(
            arrays.ascii_lower(data), starts, lengths
        )
        word_lengths[positions] = lengths
        shingle_hashes, shingle_lengths = np.zeros((2, n_positions), np.uint64)
        for shift in range(self.shingle_words):
            shingle_hashes = (
                shingle_hashes * arrays.GOLDEN_RATIO_64
                + word_hashes[shift : shift + n_positions]
            )
            shingle_lengths += word_lengths[shift : shift + n_positions]
        tokens = (
            _MAX_TOKEN_LENGTH - np.minimum(shingle_lengths, _MAX_TOKEN_LENGTH)
        ) << _HASH_BITS
        tokens |= arrays.mix64(shingle_hashes) >> (64 - _HASH_BITS)
        n_shingles = np.minimum(n_words, np.maximum(n_words - padding, 1))
        shingles = tokens.view(np.int64)[arrays.concat_ranges(text_starts, n_shingles)]
        return arrays.sort_and_deduplicate(
            shingles, arrays.lengths_to_offsets(n_shingles)
        )

    def summaries(self, texts: pa.Array) -> pa.Array:
        """Return a ``size, digest, prefix, most_private`` struct for each text's shingle set.

        Given two matching sets, consider the one whose prefix ends at the smaller token. Every
        token this prefix shares with the other set is also in the other prefix. A set therefore
        cannot match if more than ``most_private`` of its prefix tokens occur in no other prefix.
        """
        tokens, offsets = self.sets(texts)
        sizes = np.diff(offsets)

        def min_prefix_overlap(size: np.ndarray) -> np.ndarray:
            return np.minimum(1 + size // _TOKENS_PER_EXTRA, self.least_overlap(size))

        prefix_lengths = sizes - self.least_overlap(sizes) + min_prefix_overlap(sizes)
        digests = [
            xxh3_128_digest(tokens[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        prefixes = tokens[arrays.concat_ranges(offsets[:-1], prefix_lengths)]
        return arrays.to_struct(
            size=sizes,
            digest=pa.array(digests, pa.binary()),
            prefix=arrays.to_lists(prefixes, arrays.lengths_to_offsets(prefix_lengths)),
            most_private=prefix_lengths - min_prefix_overlap(self.least_overlap(sizes)),
        )

    def sketched_sets(self, texts: pa.Array) -> pa.Array:
        """Return ``tokens`` and a ``sketch`` of two MinHash values. Every text must have a word."""
        tokens, offsets = self.sets(texts)
        hashes = arrays.mix64(tokens.view(np.uint64))
        min_hash, max_hash = (
            ufunc.reduceat(hashes, offsets[:-1]) for ufunc in (np.minimum, np.maximum)
        )
        sketch = (arrays.mix64(min_hash) + max_hash).view(np.int64)
        return arrays.to_struct(tokens=arrays.to_lists(tokens, offsets), sketch=sketch)
