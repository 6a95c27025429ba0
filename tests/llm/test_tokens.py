"""Test token ids, counts and files against whole-text encoding with the ``tokenizers`` library."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from graphgauge.llm import queries, tokenizing
from graphgauge.llm.elias_fano import EliasFano
from graphgauge.llm.token_counts import LengthHistogram
from graphgauge.llm.token_files import (
    ShardReader,
    read_manifest,
    read_token_files,
    write_token_files,
)
from graphgauge.llm.tokenizing import TextEncoder, vocabulary_path
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
)

TRICKY = st.text(" \n\t\x1c\x85  　as'é1.à", max_size=30)


@pytest.fixture(scope="module")
def encoder(spark):
    return TextEncoder.load(spark, vocabulary_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def true_ids():
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.BYTE_VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300)
@given(texts=st.lists(st.sampled_from(EDGE_CASE_TEXTS) | TRICKY | st.text()))
def test_per_word_encoding_matches_whole_text_encoding(encoder, true_ids, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(true_ids, texts)
    )


def test_words_are_reencoded_when_cache_overflows(spark, true_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 40)
    small_cache_encoder = TextEncoder.load(
        spark, vocabulary_path(queries.BYTE_VOCABULARY)
    )
    for seed in (1, 2, 1):
        text = random_text(random.Random(seed), 50, "ab")
        assert small_cache_encoder.encode(pa.array([text])).to_pylist() == [
            true_ids(text)
        ]


def test_other_tokenizer_types_fall_back_to_whole_text_encoding(spark):
    path = vocabulary_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert (
        TextEncoder.load(spark, path).encode(pa.array(EDGE_CASE_TEXTS)).to_pylist()
        == expected
    )


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)).map(sorted))
def test_elias_fano_round_trip(values):
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert encoded.take(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_size_is_near_optimal_with_large_gap():
    gaps = np.random.default_rng(1).integers(0, 1000, 50_000)
    gaps[20_000] = 25_000_000
    encoded = EliasFano.encode(gaps.cumsum())
    assert (encoded.take(np.arange(len(gaps))) == gaps.cumsum()).all()
    assert 8 * len(encoded.to_bytes()) / len(gaps) < np.log2(gaps.mean()) + 2.2
    with pytest.raises(IndexError):
        encoded.take([len(gaps)])
    with pytest.raises(ValueError):
        EliasFano.encode([2, 1])


def test_token_files_store_edge_case_rows_in_doc_id_order(
    spark, encoder, true_ids, tmp_path
):
    rows = [
        (-(2**63), "lowest"),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "twice"),
        (20, "twice"),
    ]
    rows += [
        (21, random_text(random.Random(1), 200_000)),
        (2**63 - 1, "highest"),
        (None, "no id"),
    ]
    path = tmp_path / "my tokens"
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]))
    write_token_files(docs_df, str(path), encoder, end_id=70_000, shard_tokens=10)
    sequences = [[*true_ids(text), 70_000] for _, text in rows]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, sequences)
    ]
    (path / "shards" / "of-a-lost-task.ids").write_bytes(b"junk")
    assert_rows(read_token_files(spark, str(path)), expected)

    first_shard = read_manifest(spark, str(path)).filter("start = 0").first().asDict()
    assert (
        ShardReader((path / "shards").as_uri(), first_shard).document(0).tolist()
        == sequences[0]
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(path), encoder, end_id=0)


def test_token_files_and_histogram_handle_empty_input(spark, encoder, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(documents(spark, []), str(tmp_path), encoder, end_id=0)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    histogram = LengthHistogram.of(documents(spark, []), encoder)
    assert histogram.n_docs == histogram.n_tokens == histogram.by_length().count() == 0
    assert (
        histogram.quantiles([0.5]).count()
        == histogram.truncated_totals([8]).count()
        == 0
    )


def test_histogram_computes_truncated_totals_and_quantiles(spark, encoder, true_ids):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "long " * 300_000,
        *(random_text(rng, n % 9) for n in range(31)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    histogram = LengthHistogram.of(docs_df, encoder)
    lengths = sorted(len(true_ids(t)) for t in texts)
    assert (histogram.n_docs, histogram.n_tokens) == (50, sum(lengths))
    limits = [*range(45), 300_001, 10**12]
    assert_rows(
        histogram.truncated_totals(limits),
        [
            (
                limit,
                sum(n > limit for n in lengths),
                sum(min(n, limit) for n in lengths),
            )
            for limit in limits
        ],
    )
    ranks = {0.0: 1, 0.14: 7, 0.5: 25, 0.51: 26, 1.0: 50}
    assert_rows(
        histogram.quantiles(ranks),
        [(q, lengths[rank - 1]) for q, rank in ranks.items()],
    )


def test_sample_corpus_matches_reference(spark, true_ids, sample_path):
    ids_by_doc = {doc_id: true_ids(text) for doc_id, text in sample_rows(sample_path)}
    lengths = np.array([len(ids) for ids in ids_by_doc.values()])
    checksums = [zlib.crc32(np.array([*ids, 0], "<u4")) for ids in ids_by_doc.values()]
    expected = zip(
        ids_by_doc, accumulate(lengths + 1, initial=0), lengths + 1, checksums
    )
    assert_rows(queries.token_file_round_trip(spark, sample_path), list(expected))
    histogram_df = queries.token_length_histogram(spark, sample_path)
    assert_rows(
        histogram_df.select("length", "n_docs", "quantile", "truncated_tokens"),
        [
            (n, (lengths == n).sum(), (lengths <= n).mean(), lengths.clip(0, n).sum())
            for n in set(lengths)
        ],
    )
