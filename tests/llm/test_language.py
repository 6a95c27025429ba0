"""Tests for language identification, evaluated on held-out texts."""

from __future__ import annotations

import random
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from graphgauge.llm import char_ngrams, queries
from graphgauge.llm.language import (
    LanguageModel,
    TrainingConfig,
    predict_language,
    train_language_model,
)
from tests.comparing import assert_rows
from tests.llm.corpus import (
    documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
)

# Synthetic languages, two of which differ only in their letter frequencies.
ALPHABETS = {"aa": "aaabbcdef", "ff": "abcdeefff", "ru": "абвгдеж"}


def _generate_labeled_texts(
    seed: int, n_per_language: int, n_words: int
) -> list[tuple]:
    rng = random.Random(seed)
    languages = enumerate([*ALPHABETS] * n_per_language)
    return [
        (n, random_text(rng, n_words, ALPHABETS[lang]), lang) for n, lang in languages
    ]


@pytest.fixture(scope="module")
def training_rows():
    rows = _generate_labeled_texts(1, 500, 2)
    return [*rows, rows[0], (None, "abc", None), (None, None, "xx"), (5, "123", "xx")]


@pytest.fixture(scope="module")
def model(spark, training_rows):
    return train_language_model(
        with_conflicting_columns(documents(spark, training_rows, "lang"))
    )


def test_ngrams_are_counted_once_across_chunks(monkeypatch):
    monkeypatch.setattr(char_ngrams, "NGRAM_PORTION_BYTES", 7)
    _, counts, offsets = char_ngrams.count_ngrams(
        pa.array(["Ää ab-ab ab ää", "12", None, "b"])
    )
    for index, text in ((0, " ää ab ab ab ää "), (1, ""), (2, ""), (3, " b ")):
        expected = Counter(
            text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)
        )
        assert sorted(counts[offsets[index] : offsets[index + 1]]) == sorted(
            expected.values()
        )


def test_scores_are_calibrated_on_ambiguous_texts(spark, model):
    predictions = predict_language(
        documents(spark, _generate_labeled_texts(2, 500, 2), "lang"), model
    ).collect()
    accuracy = fmean(row.lang_pred == row.lang for row in predictions)
    assert accuracy > 0.85
    assert fmean(row.score for row in predictions) == pytest.approx(accuracy, abs=0.04)


def test_handles_edge_case_rows(spark, model):
    long_text = "aaa " + random_text(random.Random(3), 200_000, ALPHABETS["ff"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ -- 🙂"),
        (None, "жаба"),
        (None, "ЖАБА"),
        (4, long_text),
    ]
    predictions = predict_language(
        with_conflicting_columns(documents(spark, rows)), model
    )
    undetermined = [(doc_id, "und", 0) for doc_id in (1, 2, 3)]
    expected = [*undetermined, (None, "ru", 1), (None, "ru", 1), (4, "ff", 1)]
    assert_rows(predictions.selectExpr("doc_id", "lang_pred", "ceil(score)"), expected)


def test_model_is_independent_of_partitioning_and_round_trips(
    strained, model, training_rows, tmp_path
):
    reversed_docs = documents(strained, training_rows[::-1], "lang")
    train_language_model(reversed_docs).write(strained, str(tmp_path))
    reloaded = LanguageModel.read(strained, str(tmp_path))
    assert reloaded.languages.tolist() == sorted(ALPHABETS)
    assert all(
        np.array_equal(value, vars(model)[name])
        for name, value in vars(reloaded).items()
    )


def test_l1_penalty_makes_model_sparse(spark, model, training_rows):
    sparse = train_language_model(
        documents(spark, training_rows, "lang"), TrainingConfig(l1=0.5)
    )
    assert 1 < len(sparse.weights) < len(model.weights) / 3


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    empty = documents(spark, [], "lang")
    empty_model = train_language_model(empty)
    assert predict_language(empty, empty_model).count() == 0
    assert_rows(
        predict_language(documents(spark, [(1, "a")]), empty_model),
        [(1, "a", "und", 0.0)],
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_path):
    labels = dict(sample_rows(sample_path, "doc_id", "lang"))
    predictions = queries.language_predictions(spark, sample_path).collect()
    assert sorted(row.doc_id for row in predictions) == list(labels)
    assert (
        fmean(
            row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
        )
        > 0.98
    )
