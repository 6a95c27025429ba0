"""Predefined queries that each apply one operator to the full ``documents`` or ``pages`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr

from graphgauge.llm.extraction import extract_main_text
from graphgauge.llm.jaccard import JaccardJoin
from graphgauge.llm.language import predict_language, train_language_model
from graphgauge.llm.mixing import cycling_weights, plan_mix
from graphgauge.llm.quality import apply_cascade, standard_rules, with_signals
from graphgauge.llm.repeated_spans import remove_repeated_spans
from graphgauge.llm.sentence_pieces import PieceModel, encode_pieces
from graphgauge.llm.shingles import SimilarityConfig
from graphgauge.llm.token_counts import LengthHistogram
from graphgauge.llm.token_files import read_token_files, write_token_files
from graphgauge.llm.tokenizing import TextEncoder, vocabulary_path
from graphgauge.plans.scratch import scratch_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _load_byte_encoder(spark: SparkSession) -> TextEncoder:
    return TextEncoder.load(spark, vocabulary_path(BYTE_VOCABULARY))


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity of three-word shingles."""
    config = SimilarityConfig(shingle_words=3, percent=90)
    return JaccardJoin(read_documents(spark, sf_dir), config).components()


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset and checksum."""
    path = scratch_folder(spark, "tokens").path
    write_token_files(
        read_documents(spark, sf_dir), path, _load_byte_encoder(spark), end_id=0
    )
    return read_token_files(spark, path, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count documents by token length, with the quantile and truncated total at each length."""
    return LengthHistogram.of(
        read_documents(spark, sf_dir), _load_byte_encoder(spark)
    ).by_length()


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words selected from each document, with round-robin source weights 5, 2 and 1."""
    mix = plan_mix(read_documents(spark, sf_dir), cycling_weights(SOURCE_WEIGHTS))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of 100+ bytes, returning removal counts and a checksum of the rest."""
    return remove_repeated_spans(
        read_documents(spark, sf_dir), min_length=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, using a model trained with a 20% holdout."""
    docs = read_documents(spark, sf_dir).withColumn(
        "held_out", expr("crc32(string(doc_id)) % 5 <=> 0")
    )
    model = train_language_model(docs.filter("NOT held_out AND doc_id IS NOT NULL"))
    return predict_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


QUALITY_SIGNALS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS spot FROM split),
windows AS (
    SELECT place, spot, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY place ORDER BY spot)),
repeated AS (
    SELECT place, spot FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY place, phrase) > 1),
covered AS (
    SELECT place, count(DISTINCT spot + step) AS n FROM repeated, range(3) AS steps(step)
    GROUP BY place)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (place)
"""


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the standard rules."""
    rules = standard_rules(measured=True)
    return apply_cascade(with_signals(read_documents(spark, sf_dir)), rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (rules["too_short"] | rules["repeated_phrases"]).alias("base_failed"),
        "kept",
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = PieceModel.load(spark, vocabulary_path(PIECE_VOCABULARY))
    encoded = encode_pieces(read_documents(spark, sf_dir), model)
    return encoded.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "round_trip"
    )
