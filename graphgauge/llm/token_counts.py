"""Token count statistics from an exact histogram of encoded document lengths.

The corpus is encoded once and aggregated to one row per length. A corpus of ``t`` tokens has at
most ``sqrt(2t) + 1`` distinct lengths, so all subsequent queries run against a small table.
"""

from __future__ import annotations

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, desc, expr, lead, lit

from graphgauge.llm.tasks import make_text_udf
from graphgauge.llm.tokenizing import ENCODING_BYTES, TextEncoder
from graphgauge.plans.ranking import global_cumulative_window
from graphgauge.plans.scratch import save


class LengthHistogram:
    """Document counts per encoded length, with cumulative sums in descending order of length.

    Null or empty texts have length 0, duplicate rows are all counted, and only the ``text`` column
    is read. Empty input yields totals of 0 and empty reports.
    """

    def __init__(self, counts: DataFrame):
        """Build the histogram from ``counts``, which has one ``length, n_docs`` row per length."""
        table = save(counts, docs=F.sum("n_docs"), tokens=expr("sum(length * n_docs)"))
        self.n_docs: int = table.measured["docs"] or 0
        self.n_tokens: int = table.measured["tokens"] or 0
        length_desc_window = global_cumulative_window(desc("length"))
        self._sums = table.rows.withColumns(
            {
                "docs_at_least": F.sum("n_docs").over(length_desc_window),
                "tokens_at_least": expr("sum(length * n_docs)").over(
                    length_desc_window
                ),
                "next_shorter": lead("length", 1, -1).over(
                    Window.orderBy(desc("length"))
                ),
            }
        )

    @classmethod
    def of(cls, docs: DataFrame, encoder: TextEncoder) -> LengthHistogram:
        spark = docs.sparkSession
        broadcast_encoder = spark.sparkContext.broadcast(encoder)
        length_udf = make_text_udf(
            spark,
            lambda texts: broadcast_encoder.value.encode(texts).value_lengths(),
            "int",
            ENCODING_BYTES,
        )
        lengths = docs.select(length_udf("text").cast("long").alias("length"))
        return cls(lengths.groupBy("length").agg(expr("count(1) AS n_docs")))

    def by_length(self) -> DataFrame:
        """Return one row per distinct length.

        ``docs_at_least`` and ``tokens_at_least`` cover documents of that length or longer, and
        ``quantile`` is the fraction of documents of that length or shorter. ``truncated_tokens`` is
        how many of ``total_tokens`` remain after truncating every document to that length.
        """
        return self._sums.selectExpr(
            "length",
            "n_docs",
            "docs_at_least",
            "tokens_at_least",
            f"({self.n_docs} - docs_at_least + n_docs) / {max(self.n_docs, 1)} AS quantile",
            f"{self._tokens_within('length')} AS truncated_tokens",
            f"{self.n_docs}L AS total_docs",
            f"{self.n_tokens}L AS total_tokens",
        )

    def truncated_totals(self, limits: Iterable[int]) -> DataFrame:
        """Return ``context_limit, n_truncated_docs, truncated_tokens`` per non-negative limit."""
        limits = sorted(set(limits))
        if limits and limits[0] < 0:
            raise ValueError("a context limit cannot be negative")
        # Match each limit to the smallest length >= the limit, falling back to the maximum length.
        matches_limit = "c > next_shorter AND (c <= length OR docs_at_least = n_docs)"
        return (
            self._sums.withColumn("limits", lit(limits).cast("array<long>"))
            .selectExpr(
                "*", f"explode(filter(limits, c -> {matches_limit})) AS context_limit"
            )
            .selectExpr(
                "context_limit",
                "docs_at_least - if(context_limit >= length, n_docs, 0) AS n_truncated_docs",
                f"{self._tokens_within('least(context_limit, length)')} AS truncated_tokens",
            )
        )

    def quantiles(self, probabilities: Iterable[float]) -> DataFrame:
        """Return ``share, length``: the exact nearest-rank length quantile for each probability."""
        probabilities = sorted(set(map(float, probabilities)))
        if not all(0 <= p <= 1 for p in probabilities):
            raise ValueError("a share must lie between 0 and 1")
        ranks = [max(1, -(-Fraction(str(p)) * self.n_docs // 1)) for p in probabilities]
        requested_quantiles = arrays_zip(
            lit(probabilities).cast("array<double>").alias("share"),
            lit(ranks).cast("array<long>").alias("rank"),
        )
        rank_in_bin = f"q.rank - ({self.n_docs} - docs_at_least) BETWEEN 1 AND n_docs"
        return self._sums.withColumn("asked", requested_quantiles).selectExpr(
            f"explode(filter(asked, q -> {rank_in_bin}).share) AS share", "length"
        )

    def _tokens_within(self, limit_expr: str) -> str:
        return f"{self.n_tokens} - tokens_at_least + {limit_expr} * docs_at_least"
