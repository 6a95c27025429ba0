"""Tests for the Jaccard similarity join, using an all-pairs comparison as the reference."""

from __future__ import annotations

import random
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from graphgauge.llm import queries
from graphgauge.llm.jaccard import JaccardJoin, remove_near_duplicates
from graphgauge.llm.shingles import SimilarityConfig
from graphgauge.operators.components import _choose_leaders
from graphgauge.plans.scratch import scratch_scope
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


@given(
    st.lists(st.none() | st.text("aAbÄä \n\x0b\x00 ", max_size=40)), st.integers(1, 5)
)
def test_token_sets_preserve_shingle_overlap(texts, width):
    tokens, offsets = SimilarityConfig(width).sets(pa.array(texts, pa.string()))
    actual = [set(tokens[a:b]) for a, b in zip(offsets, offsets[1:])]
    expected = [plain.shingles(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def _make_borderline_corpus() -> list[tuple]:
    """Build near-duplicate clusters around the threshold, a chain of edits and very short texts."""
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)
    for n_words in (12, 40, 150):
        original = random_text(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + n_words // 25))
            for _ in range(70)
        ]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [" ".join(rng.choices("abcdef", k=rng.randint(1, 9))) for _ in range(80)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_finds_all_similar_pairs(strained, width, percent):
    rows = _make_borderline_corpus()
    join = JaccardJoin(documents(strained, rows), SimilarityConfig(width, percent))
    assert_rows(join.components(), plain.components(rows, width, percent))
    representative_ids = {
        row.representative for row in join.representatives().collect()
    }
    expected = plain.links(
        [row for row in rows if row[0] in representative_ids], width, percent
    )
    assert expected and 1.0 not in expected.values()
    assert_rows(
        join.links(), [(*pair, similarity) for pair, similarity in expected.items()]
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    rng = random.Random(2)
    original = random_text(rng, 150)
    docs = documents(
        spark, [(n, apply_random_edits(rng, original, 1)) for n in range(3000)]
    )
    with scratch_scope() as scope:
        components = JaccardJoin(docs).components().groupBy("component_id").count()
        assert_rows(components, [(0, 3000)])
        assert max(table.n_rows for table in scope.tables) < 10_000


def test_small_similarity_graph_is_contracted_in_spark(spark):
    rng = random.Random(4)
    texts = [random_text(rng, 150)]
    for _ in range(80):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    rows = list(enumerate(texts))
    with patch(
        "graphgauge.operators.components._choose_leaders", wraps=_choose_leaders
    ) as spy:
        actual = JaccardJoin(
            documents(spark, rows), SimilarityConfig(3, 90)
        ).components()
    assert_rows(actual, plain.components(rows, 3, 90))
    assert spy.call_count > 1


def test_handles_edge_case_rows(spark):
    rng = random.Random(3)
    long = random_text(rng, 200_000)
    short = random_text(rng, 30)
    rows = [
        (5, long),
        (4, apply_random_edits(rng, long, 50)),
        (7, short),
        (7, short),
        (None, short),
    ]
    rows += [(7, "other"), (8, None), (8, None), (9, ""), (None, "alone")]
    docs = with_conflicting_columns(documents(spark, rows))
    join = JaccardJoin(docs)
    components = [
        (5, 4),
        (4, 4),
        *[(7, 7)] * 3,
        (None, 7),
        (8, 8),
        (8, 8),
        (9, 9),
        (None, None),
    ]
    assert_rows(join.components().drop("n_shingles"), components)
    deduplicated = remove_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"), [rows[n] for n in (1, 2, 5, 6, 8, 9)]
    )


def test_handles_empty_table(spark):
    join = JaccardJoin(documents(spark, []))
    assert (
        join.components().count() == join.links().count() == join.surplus().n_rows == 0
    )


def test_components_match_reference_on_sample_corpus(spark, sample_path):
    expected = plain.components(sample_rows(sample_path), 3, 90)
    assert_rows(queries.jaccard_components(spark, sample_path), expected)
