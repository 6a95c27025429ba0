"""Tests for mixture targets, quotas and block contents against Sainte-Lague apportionment."""

from __future__ import annotations

import random
from collections import Counter
from itertools import cycle

import pytest

from graphgauge.llm import queries
from graphgauge.llm.mixing import (
    MixSettings,
    cycling_weights,
    named_weights,
    plan_mix,
    repeat_documents,
)
from tests.comparing import assert_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sample_rows,
    with_conflicting_columns,
)

SMALL_BLOCK_SETTINGS = MixSettings(block_words=16, min_blocks=1, shard_blocks=25)


def _compute_sizes_and_targets(rows):
    sizes = Counter()
    for _, text, source in sorted(rows, key=lambda row: (row[2] is None, row[2] or "")):
        sizes[source] += len(plain.words(text))
    targets = plain.compute_mixture_targets(sizes, dict(zip(sizes, cycle([5, 2, 1]))))
    return sizes, {source: targets[source] for source in sizes}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = (
        ["B"] * 3
        + ["a"] * 150
        + ["b"] * 8
        + ["é"] * 40
        + ["\U0001f600"] * 9
        + [None] * 20
    )
    records = [
        (n, "w " * rng.randint(1, 60), source) for n, source in enumerate(sources)
    ]
    records += [(None, text, "a") for text in EDGE_CASE_TEXTS] + [
        records[0],
        (999, None, "￿"),
    ]
    return records


def test_shard_quotas_match_sainte_lague_allocation(strained, rows):
    docs = with_conflicting_columns(documents(strained, rows, "source"))
    mix = plan_mix(docs, cycling_weights([5, 2, 1]), SMALL_BLOCK_SETTINGS)
    sizes, targets = _compute_sizes_and_targets(rows)
    assert targets["B"] == 3 * sizes["B"]
    assert_rows(
        mix.documents.select("source", "target").distinct(), list(targets.items())
    )

    max_blocks = {source: -(-3 * size // 16) for source, size in sizes.items()}
    winners = plain.allocate_seats_sainte_lague(
        targets, round(sizes.total() / 16), max_blocks
    )
    quotas = Counter((seat // 25, source) for seat, source in enumerate(winners))
    assert_rows(
        mix.quotas.drop("first_block"), [(*key, n) for key, n in quotas.items()]
    )

    expected_words = [
        (source, min(16 * winners.count(source), 3 * sizes[source])) for source in sizes
    ]
    assert_rows(mix.documents.groupBy("source").sum("taken"), expected_words)
    assert mix.documents.filter("taken <= 3 * size").count() == len(rows)
    for source, block, n_words in (
        mix.pieces.groupBy("source", "block").sum("n_words").collect()
    ):
        assert n_words == 16 or block == max_blocks[source] - 1


def test_mix_depends_on_seed_but_not_on_partitioning(spark, strained, rows):
    def collect_allocations(session, input_rows, seed):
        docs = documents(session, input_rows, "source")
        mix = plan_mix(docs, cycling_weights([1]), MixSettings(seed=seed))
        return Counter(mix.documents.select("doc_id", "taken").collect())

    assert (
        collect_allocations(strained, rows[::-1], 1)
        == collect_allocations(spark, rows, 1)
        != collect_allocations(spark, rows, 2)
    )


def test_whole_documents_are_repeated_or_dropped(spark):
    rows = [
        (1, "a b", "rare"),
        (2, "c d " * 300_000, "common"),
        (3, "e", None),
        (4, "", "rare"),
    ]
    docs = with_conflicting_columns(documents(spark, rows, "source"))
    mixed = repeat_documents(
        docs, plan_mix(docs, named_weights({"rare": 1, "common": 1}))
    )
    assert mixed.columns == docs.columns
    assert_rows(mixed.select("doc_id"), [(1,), (1,), (1,), (2,)])


def test_source_with_target_below_block_size_gets_partial_block(spark):
    sources = ["large"] * 300 + ["light"] * 100 + ["middling"] * 20 + ["tiny"] * 2
    docs = documents(
        spark, [(n, "w " * 100, source) for n, source in enumerate(sources)], "source"
    )
    weights = named_weights({"large": 398, "light": 3, "middling": 15, "tiny": 400})
    mix = plan_mix(docs, weights, MixSettings(min_blocks=1))
    assert mix.block_words == 2048
    expected_words = {"large": 19 * 2048, "light": 300, "middling": 1500, "tiny": 600}
    assert_rows(
        mix.documents.groupBy("source").sum("taken"), list(expected_words.items())
    )
    assert_rows(
        mix.quotas,
        [(0, source, 0, -(-n // 2048)) for source, n in expected_words.items()],
    )
    assert mix.pieces.filter("n_words <= 0").count() == 0
    doc_counts = repeat_documents(docs, mix).groupBy("source").count()
    assert_rows(
        doc_counts, [(source, round(n / 100)) for source, n in expected_words.items()]
    )


@pytest.mark.parametrize("few", [[], [(1, None, None)]])
def test_handles_table_without_words(spark, few):
    mix = plan_mix(documents(spark, few, "source"), cycling_weights([5, 2, 1]))
    assert_rows(
        mix.documents.select("doc_id", "target", "taken"), [(1, 0.0, 0)] * len(few)
    )
    assert mix.pieces.count() == 0


def test_mix_meets_targets_on_sample_corpus(spark, sample_path):
    _, targets = _compute_sizes_and_targets(
        sample_rows(sample_path, "doc_id", "text", "source")
    )
    totals = (
        queries.source_mix(spark, sample_path).groupBy("source", "target").sum("taken")
    )
    assert_rows(totals.select("source", "target"), list(targets.items()))
    assert all(abs(n_words - target) < 10 for _, target, n_words in totals.collect())
