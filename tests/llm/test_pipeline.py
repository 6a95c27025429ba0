"""Stage-by-stage tests of the corpus pipeline on a corpus with known data quality issues."""

from __future__ import annotations

import random

from pyspark.sql.functions import length, lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from graphgauge.llm.queries import PIECE_VOCABULARY
from graphgauge.llm.tokenizing import vocabulary_path
from graphgauge.plans.scratch import materialize
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = {
        n: random_text(rng, 100, "abcdefgh" if n % 2 else "stuvwxyz") for n in range(60)
    }
    rows = [
        (n, text, f"lang{n % 2}", "rare" if n < 4 else "usual")
        for n, text in clean_texts.items()
    ]
    unique_prefix = random_text(rng, 150_000, "abcdefgh") + "!"
    rows += [
        rows[5],
        (100, None, "lang0", None),
        (101, "12 34", None, "usual"),
        (102, clean_texts[7], None, None),
        (None, apply_random_edits(rng, clean_texts[9], 1), "lang1", "usual"),
        (104, unique_prefix + clean_texts[11], None, "usual"),
    ]
    input_df = documents(spark, rows, "lang", "source")
    docs_df = with_conflicting_columns(
        input_df.withColumn("n_chars", length("text").cast("long"))
    )
    stage_outputs = []
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        stage_outputs.append(docs_df.collect())
    lang_tagged, deduplicated, spans_removed, resampled, encoded = stage_outputs

    assert len(lang_tagged) == len(rows) - 2
    assert {row.lang for row in lang_tagged if row.doc_id in (102, 104)} == {"lang1"}
    assert sorted(row.doc_id for row in deduplicated) == [*clean_texts, 104]
    expected_texts = {**clean_texts, 104: unique_prefix}
    assert {row.doc_id: (row.text, row.n_chars) for row in spans_removed} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    assert sum(row.source == "rare" for row in resampled) == 12
    processor = SentencePieceProcessor(model_file=vocabulary_path(PIECE_VOCABULARY))
    assert sorted(row.doc_id for row in encoded) == sorted(
        row.doc_id for row in resampled
    )
    assert all(
        processor.decode(row.ids) == expected_texts[row.doc_id] for row in encoded
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    empty_df = documents(spark, [], "lang", "source").withColumn(
        "n_chars", lit(0).cast("long")
    )
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
