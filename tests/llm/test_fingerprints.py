"""Tests for I-Match fingerprints, using exact term sets as the reference."""

from __future__ import annotations

import random
from collections import Counter
from statistics import fmean

import pytest

from graphgauge.llm.fingerprints import MIN_TERMS, Lexicon, signature_similarity
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

_rng = random.Random(1)
VOCABULARY = random_text(_rng, 3000).split()
TEXTS = [f"the {' '.join(_rng.sample(VOCABULARY, 120))} rare{n}" for n in range(300)]


def test_fingerprints_match_when_in_band_terms_match(spark):
    texts = [
        *TEXTS,
        *(f"{text} typo{n} the" for n, text in enumerate(TEXTS[:20])),
        "the",
        "the x",
    ]
    docs = documents(spark, enumerate(texts))
    frequencies = Counter(term for text in texts for term in set(text.split()))
    band = {
        term
        for term, n in frequencies.items()
        if len(texts) ** 0.2 <= n <= len(texts) ** 0.8
    }
    lexicon = Lexicon(docs)
    assert lexicon.n_terms == len(band) and "the" not in band

    def select_terms(text):
        terms = frozenset(text.split())
        return terms & band if len(terms & band) >= MIN_TERMS else terms

    pairs = {
        (select_terms(row.text), row.fingerprint)
        for row in lexicon.fingerprint(docs).collect()
    }
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values())) == 302


def test_similarity_decreases_with_more_edits(spark):
    lexicon = Lexicon(documents(spark, enumerate(TEXTS)))
    rows = [
        (
            n_changed,
            text,
            " ".join(other.split()[:n_changed] + text.upper().split()[n_changed:]),
        )
        for text, other in zip(TEXTS, TEXTS[1:60])
        for n_changed in (0, 3, 60, 122)
    ]
    fingerprinted = lexicon.fingerprint(
        documents(spark, rows, "edited"), other="edited"
    )
    scores = fingerprinted.select(
        "doc_id", signature_similarity("fingerprint", "other")
    ).collect()
    same, near, half, unrelated = (
        fmean(x for n, x in scores if n == k) for k in (0, 3, 60, 122)
    )
    assert same == 1 and near > 0.5 > half > 0.02 and half > 5 * unrelated


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_heavily_duplicated_text_stays_similar_to_its_near_duplicate(request, session):
    session = request.getfixturevalue(session)
    added_terms = [term for term in TEXTS[1].split() if term not in TEXTS[0].split()][
        :6
    ]
    pair = documents(
        session, [(0, TEXTS[0], " ".join([TEXTS[0], *added_terms]))], "edited"
    )

    def compare_pair(texts):
        fingerprinted = Lexicon(documents(session, enumerate(texts))).fingerprint(
            pair, other="edited"
        )
        return fingerprinted.select(
            "fingerprint", signature_similarity("fingerprint", "other").alias("near")
        ).first()

    with_duplicates = compare_pair([*TEXTS, *TEXTS[1:4], *[TEXTS[0]] * 150])
    without_duplicates = compare_pair(TEXTS)
    assert with_duplicates.near == without_duplicates.near > 0
    assert with_duplicates.fingerprint == without_duplicates.fingerprint


def test_handles_edge_case_rows_with_broadcast_and_joined_lexicon(spark, strained):
    texts = [*EDGE_CASE_TEXTS, "?!", "...", " ".join(TEXTS * 5), *TEXTS, TEXTS[0]]

    def collect_fingerprints(session):
        docs = with_conflicting_columns(
            documents(session, [(None, text) for text in texts])
        )
        fingerprinted = Lexicon(docs).fingerprint(docs)
        assert fingerprinted.columns == [*docs.columns, "fingerprint"]
        self_similarity = signature_similarity("fingerprint", "fingerprint")
        return fingerprinted.select("text", "fingerprint", self_similarity).collect()

    actual = collect_fingerprints(spark)
    assert_rows(collect_fingerprints(strained), actual)
    assert len(actual) == len(texts) and {row[2] for row in actual} == {1}
    by_text = {row.text: row.fingerprint for row in actual}
    assert by_text[None] == by_text[""] != by_text["?!"] != by_text["..."]
    assert by_text["ONE  two"] == by_text["one two"] != by_text["one"]


def test_handles_empty_table_and_rejects_invalid_band(spark):
    empty = documents(spark, [])
    assert Lexicon(empty).fingerprint(empty).collect() == []
    with pytest.raises(ValueError):
        Lexicon(empty, (0.8, 0.2))
