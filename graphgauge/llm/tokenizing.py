"""Tokenize text with a pretrained vocabulary, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from graphgauge.llm.arrays import (
    from_binary,
    is_space,
    lengths_to_offsets,
    to_binary,
    to_lists,
    from_lists,
)
from graphgauge.llm.tasks import iter_text_slices
from graphgauge.sources.files import Folder

# Each batch scans the whole word cache once, so batches are larger than usual to amortize the cost.
ENCODING_BYTES = 1 << 23
_REMEMBERED_BYTES = 1 << 22
_LIBRARY_CALL_BYTES = 1 << 18

# Lookup table of the last two UTF-8 bytes of each non-ASCII whitespace character.
_ENDS_WIDE_SPACE = np.zeros((256, 256), bool)
for _space in filter(str.isspace, map(chr, range(0x80, 0x3001))):
    _ENDS_WIDE_SPACE[tuple(_space.encode()[-2:])] = True


def vocabulary_path(file_name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from local disk, or from a Hadoop file system if the path has a scheme."""
    folder, _, name = (
        path if ":/" in path else f"file://{os.path.abspath(path)}"
    ).rpartition("/")
    return Folder(spark, f"{folder}/").read_bytes(name)


class WordCache:
    """Size-bounded cache of token IDs by word.

    It keeps the first words a worker sees, which include nearly all of the frequent ones.
    """

    def __init__(self, max_bytes: int):
        self._most_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        split_points: np.ndarray,
        encode_words: Callable[[pa.Array], pa.Array],
    ) -> pa.Array:
        """Return the token IDs of each text, given split points in ``data`` that no token spans."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_points] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        n_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, to_binary(data, boundaries)]
        ).dictionary_encode()
        new_words = encoded.dictionary[n_cached:]
        ids = (
            pa.concat_arrays([self._ids, encode_words(new_words)])
            if len(new_words)
            else self._ids
        )
        n_retained = (
            int(
                np.searchsorted(
                    from_binary(encoded.dictionary)[1], self._most_bytes, "right"
                )
            )
            - 1
        )
        self._words, self._ids = encoded.dictionary[:n_retained], ids[:n_retained]
        values, word_offsets = from_lists(ids.take(encoded.indices[n_cached:]))
        return to_lists(values, word_offsets[np.searchsorted(boundaries, offsets)])


class TextEncoder:
    """Broadcastable wrapper around a Hugging Face ``tokenizers`` definition.

    It adds no special tokens and does not truncate or pad. As in the library, a special token's
    string within a text is encoded as that token, unless ``specials_as_text`` is set.
    """

    def __init__(self, definition: bytes, specials_as_text: bool = False):
        self._definition = definition
        self._specials_as_text = specials_as_text
        self._by_word = _can_split_on_whitespace(json.loads(definition))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, specials_as_text: bool = False
    ) -> TextEncoder:
        return cls(read_vocabulary(spark, path), specials_as_text)

    def __reduce__(self):
        return type(self), (self._definition, self._specials_as_text)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._specials_as_text
        return tokenizer

    @cached_property
    def _memory(self) -> WordCache:
        return WordCache(_REMEMBERED_BYTES)

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token IDs for each text. Nulls produce an empty list."""
        if not self._by_word:
            strings = (text or "" for text in texts.to_pylist())
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in strings
            ]
            return to_lists(
                np.fromiter(chain(*ids), np.int32),
                lengths_to_offsets(list(map(len, ids))),
            )
        data, offsets = from_binary(texts)
        split_points = np.flatnonzero(is_space(data[2:]) & (data[1:-1] > 0x20)) + 2
        split_points = split_points[
            ~_ENDS_WIDE_SPACE[data[split_points - 2], data[split_points - 1]]
        ]
        return self._memory.encode(data, offsets, split_points, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        chunks = []
        for batch_slice in iter_text_slices(words, _LIBRARY_CALL_BYTES):
            batch = words[batch_slice].cast(pa.string()).to_pylist()
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            )
            chunks.append(
                to_lists(np.array(encoded.ids, np.int32), lengths_to_offsets(lengths))
            )
        return pa.concat_arrays(chunks)


def _can_split_on_whitespace(definition: dict) -> bool:
    """Return whether text can safely be split wherever whitespace follows non-whitespace.

    This holds for the standard byte-level pre-tokenizer, where whitespace only starts a token.
    """
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in definition.get("added_tokens", [])
        )
    )
