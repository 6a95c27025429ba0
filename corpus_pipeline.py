"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage consumes the output of the previous one. Its result is checkpointed as Parquet under
``spark.checkpoint.dir`` and read back, so losing an executor recomputes at most part of one stage.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from graphgauge.llm.jaccard import remove_near_duplicates
from graphgauge.llm.language import UNDETERMINED, predict_language, train_language_model
from graphgauge.llm.mixing import cycling_weights, plan_mix, repeat_documents
from graphgauge.llm.queries import PIECE_VOCABULARY, SOURCE_WEIGHTS, read_documents
from graphgauge.llm.repeated_spans import remove_repeated_spans
from graphgauge.llm.sentence_pieces import PieceModel, encode_pieces
from graphgauge.llm.shingles import SimilarityConfig
from graphgauge.llm.tokenizing import vocabulary_path
from graphgauge.plans.scratch import save, scratch_scope
from graphgauge.session import build_session

MIN_LANGUAGE_SCORE = 0.5
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=5, percent=80)
MIN_REPEAT_BYTES = 100


def _pack_row(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the row in a struct so operators cannot overwrite it."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_row(docs: DataFrame, **fields: Column) -> DataFrame:
    row = col("row")
    for name, value in fields.items():
        row = row.withField(name, value)
    return docs.select(row.alias("row")).select("row.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that are unlikely to be in any of the labelled languages.

    Documents whose text is null or has no letters are dropped. A null ``lang`` is filled with the
    predicted language.
    """
    predictions = predict_language(_pack_row(docs), train_language_model(docs))
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    lang = coalesce("row.lang", "lang_pred")
    return _unpack_row(predictions.filter(is_known), text=col("text"), lang=lang)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group, and drop duplicate rows."""
    return remove_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occurred earlier, and drop documents that end up empty."""
    deduped = remove_repeated_spans(_pack_row(docs), MIN_REPEAT_BYTES).filter(
        "kept_text <> ''"
    )
    return _unpack_row(
        deduped, text=col("kept_text"), n_chars=length("kept_text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the target source weights."""
    return repeat_documents(docs, plan_mix(docs, cycling_weights(SOURCE_WEIGHTS)))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id, lang, source, ids, n_tokens, round_trip``."""
    model = PieceModel.load(spark, vocabulary_path(PIECE_VOCABULARY))
    return encode_pieces(docs, model).selectExpr(
        "doc_id", "lang", "source", "ids", "bigint(size(ids)) AS n_tokens", "round_trip"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, retaining only the final stage's checkpoint."""
    docs = read_documents(spark, sf_dir)
    previous_checkpoint = None
    for _, stage in STAGES:
        with scratch_scope() as scope:
            checkpoint = scope.keep(save(stage(spark, docs, sf_dir)))
        if previous_checkpoint is not None:
            previous_checkpoint.drop()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
