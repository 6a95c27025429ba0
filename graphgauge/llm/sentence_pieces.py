"""SentencePiece encoding via suffix-array matching, and the corresponding decoding.

The distinct uncached words in a batch are concatenated and indexed with a suffix array. Two binary
searches per piece find all its occurrences. Each occurrence is a lattice edge from its start to its
end position. The edges are sorted by position and relaxed from left to right.

In a BPE model, scores are merge priorities and cannot be summed along a path. Instead, a sequence
of pieces is the model's encoding if and only if every adjacent pair is compatible, meaning that
encoding the pair on its own yields the same two pieces. An edge is therefore relaxed if it is
compatible with the edge that reached its start, which holds for exactly one incoming edge per
position. The resulting ids match those of the ``sentencepiece`` library.
"""

from __future__ import annotations

import re
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from graphgauge.llm import arrays
from graphgauge.llm.documents import with_struct_fields
from graphgauge.llm.suffixes import build_suffix_array
from graphgauge.llm.tasks import make_text_udf, iter_text_slices
from graphgauge.llm.tokenizing import WordCache, read_vocabulary

_SPACE_MARKER = "▁"
# Neither byte occurs in UTF-8. The first terminates each word; the second sorts after all others.
_WORD_END, _HIGHEST = 0xFE, b"\xff"
_BATCH_BYTES = 1 << 21
_INDEX_BYTES = 1 << 17
_REMEMBERED_BYTES = 1 << 21
_MAX_CACHED_PAIRS = 1 << 21
# Beyond this offset in a word, there are too few edges per offset to benefit from vectorization.
_COMMON_OFFSETS = 64
_FIELD_BITS = 20
_NO_PIECE = -1
# Text a normalizer would alter: spaces, controls, a ligature, a full-width digit, a combining mark.
_NORMALIZATION_PROBE = " A  b\t\nﬁ１é "


class PieceModel:
    """A broadcastable SentencePiece BPE model with byte fallback.

    The model must not normalize text, other than adding a leading space, and no piece may span two
    words. Other models are rejected.
    """

    def __init__(self, model_proto: bytes):
        self._content = model_proto
        processor = SentencePieceProcessor(model_proto=model_proto)
        self._prefix = " " if processor.normalize("a") != "a" else ""
        self._pieces: dict[int, str] = {}
        self._byte_ids = np.full(256, _NO_PIECE, np.int32)
        surfaces = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                self._pieces[piece_id] = piece.replace(_SPACE_MARKER, " ")
                surfaces.append(self._pieces[piece_id].encode())
        self._surfaces = pa.array(surfaces, pa.binary())
        self._scores = {
            piece: processor.get_score(i) for i, piece in self._pieces.items()
        }
        self._opens_word = np.zeros(len(surfaces), bool)
        self._opens_word[
            [i for i, piece in self._pieces.items() if piece.startswith(" ")]
        ] = True
        self._verdicts = np.array([np.iinfo(np.int64).max])
        self._memory = WordCache(_REMEMBERED_BYTES)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PieceModel:
        model = cls(read_vocabulary(spark, path))
        processor = SentencePieceProcessor(model_proto=model._content)
        pieces = list(model._pieces.values())
        probe = _NORMALIZATION_PROBE + "".join(pieces[:256] + pieces[::64])
        if (
            model._byte_ids.min() == _NO_PIECE
            or any(re.search("[^ ] ", piece) for piece in pieces)
            or model.encode(pa.array([probe]))[0].as_py() != processor.encode(probe)
        ):
            raise ValueError(
                f"{path} is not a plain byte-pair model with byte fallback"
            )
        return model

    def __reduce__(self):
        return type(self), (self._content,)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids. Null or empty texts yield an empty list."""
        unescaped = pc.replace_substring(texts, _SPACE_MARKER, " ")
        prefixed = pc.binary_join_element_wise(self._prefix, unescaped, "")
        data, offsets = arrays.from_binary(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_space = data == ord(" ")
        word_boundaries = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        return self._memory.encode(data, offsets, word_boundaries, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = arrays.from_binary(words)
        text = np.insert(data, offsets[1:], _WORD_END)
        backpointers = np.full(len(text) + 1, _NO_PIECE, np.int32)
        for chunk_start in range(0, len(text), _INDEX_BYTES):
            self._relax(backpointers[chunk_start:], *self._edges(text[chunk_start:]))

        # Word terminators and out-of-vocabulary characters have no incoming edge; use byte fallback.
        ids = np.where(
            backpointers[1:] == _NO_PIECE, self._byte_ids[text], backpointers[1:]
        )
        piece_lengths = memoryview(pc.binary_length(self._surfaces).to_numpy()[ids])
        on_path, pos = bytearray(len(text)), len(text) - 1
        while pos >= 0:
            on_path[pos] = True
            pos -= piece_lengths[pos]
        ends = np.flatnonzero(np.frombuffer(on_path, bool) & (text != _WORD_END))
        return arrays.to_lists(
            ids[ends], np.searchsorted(ends, offsets + np.arange(len(offsets)))
        )

    @cached_property
    def _patterns(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each piece's id, length, and lower and upper bounds on the suffixes starting with it."""
        pieces, ids = zip(
            *sorted((piece.encode(), i) for i, piece in self._pieces.items())
        )
        lengths = np.array([len(piece) for piece in pieces])
        upper_bounds = np.array(
            [piece.ljust(lengths.max(), _HIGHEST) for piece in pieces]
        )
        return (
            np.array(ids),
            lengths,
            np.array(pieces, upper_bounds.dtype),
            upper_bounds,
        )

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the piece matches starting in the first chunk of ``text``, sorted by in-word offset.

        Returns the offsets and a three-row array of start positions, end positions and piece ids.
        """
        ids, lengths, lower_bounds, upper_bounds = self._patterns
        depth = upper_bounds.itemsize
        chunk = text[: _INDEX_BYTES + depth]
        suffix_array = build_suffix_array(chunk, depth)
        padded = np.append(chunk, np.zeros(depth, np.uint8))
        suffixes = np.ndarray(
            len(suffix_array), upper_bounds.dtype, padded, strides=(1,)
        )[suffix_array]
        first_match = np.searchsorted(suffixes, lower_bounds)
        counts = np.searchsorted(suffixes, upper_bounds, "right") - first_match
        starts = suffix_array[arrays.concat_ranges(first_match, counts)]
        patterns = np.arange(len(ids)).repeat(counts)

        word_lengths = np.diff(
            np.flatnonzero(np.append(chunk == _WORD_END, True)), prepend=-1
        )
        offsets = arrays.concat_ranges(np.zeros_like(word_lengths), word_lengths)[
            starts
        ]
        keys = (offsets << _FIELD_BITS | starts) << _FIELD_BITS | patterns
        keys = np.sort(keys[starts < _INDEX_BYTES])
        mask = (1 << _FIELD_BITS) - 1
        starts = keys >> _FIELD_BITS & mask
        patterns = keys & mask
        edges = np.stack([starts, starts + lengths[patterns], ids[patterns]])
        return keys >> 2 * _FIELD_BITS, edges

    def _relax(
        self, backpointers: np.ndarray, offsets: np.ndarray, edges: np.ndarray
    ) -> None:
        """Record at each position the last piece in the encoding of the word prefix ending there."""
        *levels, tail_edges = np.hsplit(
            edges, np.searchsorted(offsets, np.arange(1, _COMMON_OFFSETS))
        )
        for starts, ends, pieces in filter(np.size, levels):
            valid = self._may_follow(backpointers[starts], pieces)
            backpointers[ends[valid]] = pieces[valid]
        backpointer_view = memoryview(backpointers)
        is_compatible = cache(self._stay_apart)
        for start, end, piece in zip(*map(memoryview, tail_edges)):
            if backpointer_view[end] == _NO_PIECE and is_compatible(
                backpointer_view[start], piece
            ):
                backpointer_view[end] = piece

    def _may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Batched ``_stay_apart``. Pairs are cached in a sorted array, with the result in bit 0."""
        pairs, inverse = np.unique(
            left_ids.astype(np.int64) << 32 | right_ids << 1, return_inverse=True
        )
        if len(self._verdicts) > _MAX_CACHED_PAIRS:
            self._verdicts = self._verdicts[-1:]
        indices = np.searchsorted(self._verdicts, pairs)
        entries = self._verdicts[indices]
        misses = np.flatnonzero(entries & ~1 != pairs)
        entries[misses] = [
            p | self._stay_apart(p >> 32, p % 2**32 >> 1)
            for p in pairs[misses].tolist()
        ]
        self._verdicts = np.insert(self._verdicts, indices[misses], entries[misses])
        return (entries & 1).astype(bool)[inverse]

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Return whether BPE-encoding the concatenation of two pieces yields the same two pieces."""
        expected = [
            self._pieces[piece] for piece in (left_id, right_id) if piece != _NO_PIECE
        ]
        symbols = list("".join(expected))
        while merges := [
            (-score, pos)
            for pos in range(len(symbols) - 1)
            if (score := self._scores.get(symbols[pos] + symbols[pos + 1])) is not None
        ]:
            _, pos = min(merges)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == expected

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Invalid UTF-8 bytes become replacement characters."""
        ids, offsets = arrays.from_lists(id_lists)
        data, piece_offsets = arrays.from_binary(self._surfaces.take(ids))
        text_offsets = piece_offsets[offsets]
        texts = arrays.to_binary(data, text_offsets)
        if self._prefix and len(ids):
            first_nonempty = np.minimum(
                np.searchsorted(piece_offsets, text_offsets[:-1], "right") - 1,
                len(ids) - 1,
            )
            without_prefix = pc.binary_replace_slice(texts, 0, 1, b"")
            texts = pc.if_else(
                self._opens_word[ids[first_nonempty]], without_prefix, texts
            )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids``, the encoding of the full ``text``, and ``round_trip``, true if it decodes back.

    No BOS or EOS tokens are added, so a null or empty text has no ids. Rows are encoded
    independently, including duplicates. Other columns pass through unless they are overwritten.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def encode(texts: pa.Array) -> pa.Array:
        ids = broadcast_model.value.encode(texts)
        decoded = pa.concat_arrays(
            [
                broadcast_model.value.decode(ids[chunk])
                for chunk in iter_text_slices(ids)
            ]
        )
        return arrays.to_struct(
            ids=ids, round_trip=pc.equal(decoded, texts.fill_null(""))
        )

    encode_udf = make_text_udf(
        spark, encode, "ids array<int>, round_trip boolean", _BATCH_BYTES
    )
    return with_struct_fields(docs, encode_udf("text"))


def decode_pieces(
    df: DataFrame, model: PieceModel, output_col: str = "text"
) -> DataFrame:
    """Decode ``ids`` into ``output_col``. A null or empty list yields an empty string.

    This is the inverse of ``encode_pieces``, except that a literal space marker (U+2581) decodes
    to a space. Control ids are skipped, and an out-of-vocabulary id raises an error.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    decode_udf = make_text_udf(
        df.sparkSession, lambda ids: broadcast_model.value.decode(ids), "string"
    )
    return df.withColumn(output_col, decode_udf("ids"))
