"""Test suffix arrays, LCP arrays and repeated span removal against brute-force string comparison."""

from __future__ import annotations

import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from graphgauge.llm import queries
from graphgauge.llm.repeated_spans import remove_repeated_spans
from graphgauge.llm.suffixes import (
    build_bounded_lcp_array,
    build_suffix_array,
    window_class_ids,
)
from tests.comparing import assert_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    sample_rows,
    with_conflicting_columns,
)

BYTE_STRINGS = st.lists(
    st.sampled_from([b"\x00", b"a", b"ab" * 9, b"\xff"]), max_size=40
).map(b"".join)


@given(BYTE_STRINGS, st.integers(1, 40))
def test_suffix_and_bounded_lcp_arrays_match_brute_force(data, limit):
    suffix_array = sorted(range(len(data) + 1), key=lambda pos: data[pos:])
    assert (
        build_suffix_array(np.frombuffer(data, np.uint8), len(data)).tolist()
        == suffix_array
    )
    bwt = np.array([data[pos - 1] + 1 if pos else 0 for pos in suffix_array])
    expected_lcp = [
        len(commonprefix([data[a:], data[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_bounded_lcp_array(bwt, limit).tolist() == [
        min(n, limit) for n in [0, *expected_lcp]
    ]


@given(BYTE_STRINGS, st.integers(1, 40))
def test_equal_windows_have_same_class_id(data, length):
    class_ids = window_class_ids(np.frombuffer(data, np.uint8), length).tolist()
    windows = [data[pos : pos + length] for pos in range(len(data))]
    assert len(set(class_ids)) == len(set(windows)) == len(set(zip(class_ids, windows)))


def _assert_spans_match_reference(result_df, rows, length):
    reference = plain.repeats(rows, length)
    expected = [
        (doc_id, spans, kept_bytes) for doc_id, (spans, kept_bytes) in reference.items()
    ]
    assert_rows(result_df.select("doc_id", "spans", "kept_bytes"), expected)


@pytest.mark.parametrize(
    ("length", "index_bytes"), [(100, 1 << 18), (100, 1000), (9, 400)]
)
def test_removal_is_exact_regardless_of_index_size(strained, length, index_bytes):
    rng = random.Random(1)
    passage = random_text(rng, 25)
    base_text = random_text(rng, 300)
    min_span = random_text(rng, 40)[:length]
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 700,
        "xy" * 300,
        min_span,
        min_span,
        min_span[:-1],
        min_span[:50],
        min_span[50:],
    ]
    texts += [
        random_text(rng, 15, "ab") + passage + random_text(rng, 15, "ab")
        for _ in range(60)
    ]
    texts += [apply_random_edits(rng, base_text, n_edits) for n_edits in range(12)]
    rows = list(zip(rng.sample(range(-99, 99), len(texts)), texts, strict=True))
    _assert_spans_match_reference(
        remove_repeated_spans(documents(strained, rows), length, index_bytes),
        rows,
        length,
    )


def test_handles_very_long_texts(spark):
    long_text = random_text(random.Random(2), 120_000)
    rows = [(1, long_text), (2, f"new {long_text[300_000:]} {long_text[:300_050]}")]
    _assert_spans_match_reference(
        remove_repeated_spans(documents(spark, rows)), rows, 100
    )


def test_handles_edge_case_rows(spark):
    passage = random_text(random.Random(3), 40)
    first_text = f"é{passage}é"
    # These characters share a UTF-8 byte with the ones surrounding the first occurrence.
    rows = [
        (1, first_text),
        (1, first_text),
        (None, first_text),
        (2, f"a©{passage}èb"),
        (2, "short"),
        (3, None),
    ]
    result_df = remove_repeated_spans(with_conflicting_columns(documents(spark, rows)))
    passage_length = len(passage)
    expected = [(1, 0, first_text)] * 2 + [
        (None, passage_length + 4, ""),
        (2, passage_length + 2, "ab"),
    ]
    expected += [(2, 0, "short"), (3, 0, "")]
    assert_rows(result_df.select("doc_id", "n_removed", "kept_text"), expected)
    assert_rows(
        result_df.select("doc", "_work0", "`odd.name`").distinct(), [("mine",) * 3]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, sample_path):
    expected = []
    for doc_id, (spans, kept_bytes) in plain.repeats(
        sample_rows(sample_path), 100
    ).items():
        n_removed = sum(end - start for start, end in spans)
        digest = sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, n_removed + len(kept_bytes), n_removed, len(spans), digest)
        )
    assert_rows(queries.repeated_passages(spark, sample_path), expected)
