"""Tests for quality signals and the filter cascade. The low-quality texts are synthetic."""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql.functions import expr, repeat, sha2

from graphgauge.llm import queries
from graphgauge.llm.quality import SIGNALS, apply_cascade, plan_cascade, with_signals
from tests.comparing import assert_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)


def test_signals_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a a a",
        "a a a a",
        "x\n \nx\n \nx \nx",
        random_text(rng, 100_000, "abc"),
    ]
    texts += ["".join(rng.choices("ab \n\t|", k=length)) for length in range(120)]
    result_df = with_signals(
        with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    )
    assert_rows(
        result_df.select(*SIGNALS),
        [tuple(plain.quality_signals(text).values()) for text in texts],
    )


def test_each_default_rule_rejects_matching_document(spark):
    rng = random.Random(2)
    clean_text = random_text(rng, 200)
    texts_by_rule = {
        None: f"menu\n{clean_text}\nmenu",
        "too_short": None,
        "repeated_phrases": f"{clean_text} {clean_text}",
        "repeated_lines": clean_text + "\nback to the menu" * 30,
        "odd_word_length": clean_text.replace(" ", "", 140),
        "symbols": clean_text.replace(" ", "# ", 40),
        "capitals": clean_text.upper(),
        "numbers": random_text(rng, 200, "0123456789"),
        "cut_off_lines": clean_text.replace(" ", "...\n", 3),
    }
    result_df = apply_cascade(
        with_conflicting_columns(documents(spark, enumerate(texts_by_rule.values())))
    )
    expected = [
        (doc_id, rule, rule is None) for doc_id, rule in enumerate(texts_by_rule)
    ]
    assert_rows(result_df.select("doc_id", "rejected_by", "kept"), expected)


def test_rules_are_ordered_by_rejections_per_cost(spark):
    docs_df = documents(spark, [(n, "word " * 50) for n in range(400)])
    slow_predicate = sha2(repeat("text", 4000), 512) != ""
    rules = {
        "costly": slow_predicate & expr("doc_id % 2 = 0"),
        "useless": ~slow_predicate,
        "cheap": expr("doc_id % 4 = 0"),
    }
    plan = plan_cascade(docs_df, rules)
    assert [estimate.name for estimate in plan] == ["cheap", "costly", "useless"]
    assert [estimate.rejected_share for estimate in plan[:2]] == [0.25, 0.5]


def test_cascade_short_circuits_after_first_rejection(spark):
    docs_df = documents(
        spark, [(0, "fails the division"), (1, "fine"), (None, "undecided")]
    )
    rules = {"risky": expr("1 / doc_id > 5"), "zero": expr("doc_id = 0")}
    result_df = apply_cascade(docs_df, rules, ["zero", "risky"])
    assert_rows(
        result_df.select("doc_id", "kept"), [(0, False), (1, True), (None, True)]
    )
    with pytest.raises(ValueError):
        apply_cascade(docs_df, rules, ["zero"])


def test_empty_input_returns_no_rows(spark):
    assert apply_cascade(documents(spark, [])).collect() == []


def test_sample_corpus_matches_duckdb_without_python_udfs_or_shuffles(
    spark, sample_path
):
    result_df = queries.quality_verdicts(spark, sample_path)
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{sample_path}/documents.parquet'")
        assert_rows(
            result_df.drop("kept"), conn.sql(queries.QUALITY_SIGNALS_SQL).fetchall()
        )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    high_quality_df = spark.read.parquet(f"{sample_path}/labels.parquet").filter(
        "quality = 1"
    )
    assert (
        result_df.join(high_quality_df, "doc_id").filter("kept = base_failed").count()
        == 0
    )
