"""Helpers for building small test corpora. All texts are synthetic, including the edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE  two",
    "one two",
    "a\x00b   c  d\u0085 e\r\n\r\n  f ",
    "Ünï¢ödé 漢字 🙂🙂 İSTANBUL ß é",
    "it's <|endoftext|> we'll <s> 12345 #*$%&|<>",
]
# Internal and output column names of the operators, used to expose name collisions in joins.
CONFLICTING_COLUMNS = """doc version size digest tokens set_id label start base bytes anchor row rank draw
    host wrapper terms copies count before total _work0 _WORK1 score kept ids spans""".split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(("text", *extra_columns), pa.string())}
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, "odd.name"])
    )


def random_text(
    rng: random.Random, n_words: int, letters: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, rng.randint(0, 2))
    return " ".join(words)


def sample_rows(path: str, *columns: str, table: str = "documents") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{path}/{table}.parquet", columns=list(columns or ("doc_id", "text"))
    )
    return sorted(zip(*arrow_table.to_pydict().values(), strict=True))
