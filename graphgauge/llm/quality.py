"""Apply quality filters as a short-circuit cascade, using only built-in Spark functions.

A document is dropped by the first rule that rejects it, and later rules are not evaluated. For
independent rules, expected cost is minimized by running them in descending order of rejections per
unit of cost (Hellerstein and Stonebraker, 1993). Rejection rate and cost are measured on a sample.
The order affects which rule is reported as the rejection reason, never whether a document is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    isnull,
    java_method,
    length,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from graphgauge.llm.documents import (
    WORD_PATTERN,
    text_or_empty,
    unused_column_name,
    split_words,
)
from graphgauge.plans.scratch import materialize, scratch_scope

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3
_SAMPLE_STEPS = 1 << 40


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` lazily and at most once."""
    return transform(array(value), func)[0]


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a duplicate n-gram. Sorting makes equal n-grams adjacent."""
    n_ngrams = greatest(size(tokens) - (_WINDOW_WORDS - 1), lit(0))
    ngrams = arrays_zip(
        *(F.slice(tokens, 1 + k, n_ngrams) for k in range(_WINDOW_WORDS))
    )
    # The hash short-circuits most comparisons; comparing the words guards against collisions.
    indexed_ngrams = transform(
        ngrams,
        lambda x, i: struct(F.hash(x).alias("hash"), x.alias("words"), i.alias("at")),
    )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def equals_at(ngram: Column, index: Column) -> Column:
            other = get(sorted_ngrams, index)
            return (ngram["hash"] == other["hash"]) & (ngram["words"] == other["words"])

        duplicates = F.filter(
            sorted_ngrams, lambda x, i: equals_at(x, i - 1) | equals_at(x, i + 1)
        )
        positions = transform(
            duplicates, lambda x: sequence(x["at"], x["at"] + _WINDOW_WORDS - 1)
        )
        return size(array_distinct(flatten(positions)))

    return _let(sort_array(indexed_ngrams), count_covered_words)


def signal_columns(tokens: Column | None = None) -> dict[str, Column]:
    """Return the quality signals of ``text`` used by the rules. All are 0 for null or empty text.

    ``word_chars`` counts the code points in words, ``n_lines`` the non-blank lines, and
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words in trigrams that occur more than once. Pass ``tokens`` to reuse already split words.
    """
    text = text_or_empty()
    tokens = split_words(text) if tokens is None else tokens
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    signals = {
        "n_words": size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_symbols": _count_matches(text, _SYMBOL_PATTERN),
        "n_lines": size(lines),
        "n_dup_lines": _let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": _let(tokens, _count_repeated_words),
    }
    return {name: signal.cast("long") for name, signal in signals.items()}


def with_signals(docs: DataFrame) -> DataFrame:
    """Add all ``SIGNALS`` as columns, tokenizing each text only once."""
    tokens_col = unused_column_name(docs)
    tokenized = docs.withColumn(tokens_col, split_words(text_or_empty()))
    return tokenized.withColumns(signal_columns(col(tokens_col))).drop(tokens_col)


def standard_rules(measured: bool = False) -> dict[str, Column]:
    """Return the default rejection predicates, suitable for any space-delimited language.

    If ``measured`` is true, they read the columns added by ``with_signals`` instead of recomputing
    the signals.
    """
    signals = {name: col(name) for name in SIGNALS} if measured else signal_columns()
    text = text_or_empty()
    n_words = signals["n_words"]
    n_lines = signals["n_lines"]
    scaled_repeats = 100 * signals["n_repeat_words"]
    return {
        "too_short": n_words < 50,
        "repeated_phrases": scaled_repeats > 50 * n_words,
        "repeated_lines": (100 * signals["n_dup_lines"] > 30 * n_lines)
        & (scaled_repeats > 30 * n_words),
        "odd_word_length": ~try_divide(signals["word_chars"], n_words).between(2, 15),
        "symbols": 100 * signals["n_symbols"] > 10 * n_words,
        "capitals": 100 * _count_matches(text, r"\p{Lu}{2,}") > 50 * n_words,
        "numbers": 100 * _count_matches(text, "[0-9]") > 30 * signals["word_chars"],
        "cut_off_lines": 100 * _count_matches(text, r"(?m)[.…](?<=\.\.\.|…)$")
        > 30 * n_lines,
    }


@dataclass(frozen=True)
class RuleEstimate:
    name: str
    nanoseconds: float
    rejected_share: float

    @property
    def rejections_per_cost(self) -> float:
        return self.rejected_share / max(self.nanoseconds, 1.0)


def plan_cascade(
    docs: DataFrame,
    rules: Mapping[str, Column],
    sample_rows: int = 2000,
    seed: int = 42,
) -> list[RuleEstimate]:
    """Profile each rule on about ``sample_rows`` documents and rank by rejections per unit of cost.

    The executor clock is read inside the query plan, just before and after each evaluation. A rule
    that rejects nothing is counted as half a rejection, so the cheaper of two such rules runs
    first. For empty input, the rules keep their original order.
    """
    sample_threshold = _SAMPLE_STEPS * sample_rows // max(docs.count(), sample_rows, 1)
    is_sampled = (
        pmod(xxhash64(lit(seed), "doc_id", "text"), lit(_SAMPLE_STEPS))
        < sample_threshold
    )
    nano_time = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")
    # Give each rule its own branch, so that shared subexpressions cannot hide its cost.
    rule_col = unused_column_name(docs)
    measurement = lit(None).cast("array<long>")
    for rule, predicate in rules.items():
        timed_result = array(nano_time, when(predicate, 1).otherwise(0), nano_time)
        measurement = when(col(rule_col) == rule, timed_result).otherwise(measurement)
    with scratch_scope():
        stats_df = (
            materialize(docs.filter(is_sampled))
            .withColumn(rule_col, explode(lit(list(rules)).cast("array<string>")))
            .select(col(rule_col).alias("rule"), measurement.alias("trial"))
            .groupBy("rule")
            .agg(
                expr("avg(trial[2] - trial[0])"),
                expr("greatest(sum(trial[1]), 0.5D) / count(1)"),
            )
        )
        stats_by_rule = {rule: stats for rule, *stats in stats_df.collect()}
    estimates = [
        RuleEstimate(rule, *stats_by_rule.get(rule, (0.0, 0.0))) for rule in rules
    ]
    return sorted(estimates, key=lambda estimate: -estimate.rejections_per_cost)


def apply_cascade(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the first rule that rejects the document.

    If ``order`` is omitted, it is planned from a sample. That plan depends on timings, so pass
    ``order`` when ``rejected_by`` must be deterministic. A rule that evaluates to null passes. The
    standard rules reject null or empty text as too short, and evaluate each row independently.
    """
    rules = standard_rules() if rules is None else rules
    if order is None:
        order = [estimate.name for estimate in plan_cascade(docs, rules)]
    if sorted(order) != sorted(rules):
        raise ValueError("the order must name every rule once")
    rejected_by = lit(None).cast("string")
    for rule in reversed(order):
        rejected_by = when(rules[rule], rule).otherwise(rejected_by)
    return docs.withColumn("rejected_by", rejected_by).withColumn(
        "kept", isnull("rejected_by")
    )
