"""Test encoding and decoding against the ``sentencepiece`` library."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from graphgauge.llm import queries
from graphgauge.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from graphgauge.llm.tokenizing import vocabulary_path
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
)

REPEATED_CHAR_TEXTS = st.lists(
    st.tuples(st.sampled_from(" ▁a=-.\n\r"), st.integers(1, 40)), max_size=6
).map(lambda runs: "".join(character * n for character, n in runs))


@pytest.fixture(scope="module")
def model(spark):
    return PieceModel.load(spark, vocabulary_path(queries.PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=vocabulary_path(queries.PIECE_VOCABULARY))


@settings(max_examples=150)
@given(
    texts=st.lists(st.sampled_from(EDGE_CASE_TEXTS) | REPEATED_CHAR_TEXTS | st.text())
)
def test_encode_matches_sentencepiece_for_arbitrary_text(model, library, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text or "") for text in texts]
    assert model.decode(ids).to_pylist() == [
        (text or "").replace("▁", " ") for text in texts
    ]


def test_encode_matches_sentencepiece_for_shuffled_vocabulary(model, library):
    pieces = [
        library.id_to_piece(piece_id) for piece_id in range(library.get_piece_size())
    ]
    random.Random(1).shuffle(pieces)
    texts = ["".join(pieces[start : start + 50]) for start in range(0, len(pieces), 50)]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decode_handles_non_canonical_id_sequences(model, library):
    word_id, space_id, invalid_byte_id = (
        library.piece_to_id(piece) for piece in ("▁the", "▁", "<0xC3>")
    )
    sequences = [
        [1, word_id, 2],
        [],
        [1],
        [space_id, word_id],
        [invalid_byte_id, word_id],
        [word_id, 0],
        [2, 2],
    ]
    assert model.decode(pa.array(sequences)).to_pylist() == [
        library.decode(ids) for ids in sequences
    ]


def test_load_rejects_model_with_text_normalization(spark, tmp_path):
    # The appended bytes enable the normalizer's removal of extra whitespace.
    model_bytes = (
        Path(vocabulary_path(queries.PIECE_VOCABULARY)).read_bytes()
        + b"\x1a\x02\x20\x01"
    )
    (tmp_path / "other.model").write_bytes(model_bytes)
    with pytest.raises(ValueError, match="plain byte-pair"):
        PieceModel.load(spark, str(tmp_path / "other.model"))


def test_round_trip_handles_edge_case_rows(spark, model, library):
    long_word = random_text(random.Random(2), 110_000).replace(" ", "")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (99, long_word),
    ]
    encoded_df = encode_pieces(with_conflicting_columns(documents(spark, rows)), model)
    assert_rows(
        decode_pieces(encoded_df, model).select("doc_id", "ids", "text", "tokens"),
        [
            (doc_id, library.encode(text or ""), text or "", "mine")
            for doc_id, text in rows
        ],
    )
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )
    assert (
        decode_pieces(spark.sql("SELECT null::array<int> AS ids"), model).first().text
        == ""
    )


def test_sample_corpus_matches_reference(spark, library, sample_path):
    ids_by_doc = {
        doc_id: library.encode(text) for doc_id, text in sample_rows(sample_path)
    }
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in ids_by_doc.items()]
    assert_rows(queries.piece_round_trip(spark, sample_path), expected)
