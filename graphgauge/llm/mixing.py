"""Mix sources to target weights using Sainte-Laguë apportionment.

Each source's documents are shuffled with a seed, concatenated once per epoch, and split into
fixed-length blocks. Block ``k`` of a source has priority ``target / (2k + 1)``, and the blocks with
the highest priority are selected. They fill the shards in priority order, so every shard has a
whole number of blocks from each source and is itself close to the target mix. A source whose target
is less than one block is excluded from the ranking. It gets a single partial block of that many
words, placed after the selected blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    size,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from graphgauge.llm.documents import (
    KEY_COLUMNS,
    join_as_struct,
    key_columns,
    text_or_empty,
    unused_column_name,
    split_words,
)
from graphgauge.plans.broadcast import broadcast_if_small
from graphgauge.plans.ranking import (
    global_rank,
    running_total_by_range,
    global_cumulative_window,
)
from graphgauge.plans.scratch import ScratchTable, save


@dataclass(frozen=True)
class MixSettings:
    """Settings for the size, block layout and shuffle seed of a mix.

    The word budget is ``share`` times the corpus word count, and no word is used more than
    ``max_epochs`` times. Blocks have ``block_words`` words, or fewer if the mix would otherwise
    have fewer than ``min_blocks`` blocks.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    min_blocks: int = 1 << 16
    shard_blocks: int = 4096
    seed: int = 42

    def __post_init__(self) -> None:
        counts = self.max_epochs, self.block_words, self.min_blocks, self.shard_blocks
        if self.share < 0 or min(counts) < 1:
            raise ValueError(
                "the share cannot be negative, and all counts must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """The assignment of document words to blocks and shards.

    * ``documents``: ``doc_id, source, size, source_size, target, taken`` and the document key.
    * ``quotas``: ``shard, source, first_block, n_blocks``.
    * ``pieces``: ``shard, source, block, doc_id, epoch, first_word, n_words``, the word ranges that
      make up each block.
    """

    block_words: int
    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def cycling_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted by code point with the null source last."""
    return lit([float(weight) for weight in weights])[col("source_rank") % len(weights)]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(w) for w in weights.values()])
    )
    return coalesce(try_element_at(weight_map, "source"), lit(float(default)))


def plan_mix(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Select word ranges from the documents and assign them to shards.

    ``weight`` is evaluated on ``source, source_size, source_rank``; sources without a positive
    weight are excluded. A null source is treated as a regular source. Null or empty text has size 0
    and is never selected, and duplicate rows are counted separately. Priority ties are broken by
    source rank. Other columns are ignored, and empty input produces an empty plan.
    """
    word_count = size(split_words(text_or_empty())).cast("long")
    doc_sizes = save(
        docs.select("doc_id", "source", *key_columns(), word_count.alias("size")),
        words=F.sum("size"),
    )
    word_budget = settings.share * (doc_sizes.measured["words"] or 0)
    source_targets = _compute_source_targets(
        doc_sizes.rows, weight, word_budget, settings.max_epochs
    )
    total_words = source_targets.measured["words"] or 0.0
    block_words = min(
        settings.block_words, max(1, round(total_words) // settings.min_blocks)
    )
    quotas = _compute_shard_quotas(source_targets.rows, block_words, settings)

    source_lookup = broadcast_if_small(
        source_targets.rows.withColumnRenamed("source", "name"), source_targets.n_rows
    )
    shuffled = doc_sizes.rows.join(source_lookup, expr("source <=> name")).withColumn(
        "draw", xxhash64(lit(settings.seed), *KEY_COLUMNS)
    )
    doc_offsets = save(
        running_total_by_range(
            shuffled, "source_rank", ["draw", *KEY_COLUMNS], col("size")
        )
    ).rows
    pieces = _pieces(doc_offsets, quotas, block_words, settings.max_epochs)
    join_keys = ["source_rank", "before", "size"]
    selected_word_counts = pieces.groupBy(*join_keys).agg(expr("sum(n_words) AS taken"))
    return MixPlan(
        block_words,
        doc_offsets.join(selected_word_counts, join_keys, "left").selectExpr(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            *KEY_COLUMNS,
        ),
        quotas.drop("source_rank"),
        pieces.select(
            "shard", "source", "block", "doc_id", "epoch", "first_word", "n_words"
        ),
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, word_budget: float, max_epochs: int
) -> ScratchTable:
    """Allocate the word budget by weight, redistributing any excess over a source's cap.

    This is water-filling: sources reach their caps in ascending order of cap / weight. Assuming
    that a prefix of them is capped gives a candidate level (words per unit of weight) for the rest,
    and the true level is the maximum candidate. The global windows process only one row per source.
    """
    source_window = global_cumulative_window(asc_nulls_last("source"))
    ranked_sources = (
        doc_sizes.groupBy("source")
        .agg(expr("sum(size) AS source_size"))
        .withColumn("source_rank", count("*").over(source_window) - 1)
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("cap", max_epochs * col("source_size"))
    )
    sort_keys = [try_divide("cap", "weight"), col("source_rank")]
    preceding_caps = expr("sum(if(weight > 0, cap, 0))").over(
        global_cumulative_window(*sort_keys)
    ) - col("cap")
    remaining_weight = F.sum("weight").over(
        global_cumulative_window(*map(desc, sort_keys))
    )
    level = when(col("weight") > 0, (word_budget - preceding_caps) / remaining_weight)
    levels = save(ranked_sources.withColumn("level", level), highest=F.max("level"))
    target = least("cap", col("weight") * (levels.measured["highest"] or 0.0))
    return save(
        levels.rows.select(
            "source", "source_rank", "source_size", target.alias("target")
        ),
        words=F.sum("target"),
    )


def _compute_shard_quotas(
    source_targets: DataFrame, block_words: int, settings: MixSettings
) -> DataFrame:
    eligible_sources = save(
        source_targets.filter(f"target >= {block_words}"), words=F.sum("target")
    )
    n_blocks = round(round(eligible_sources.measured["words"] or 0.0) / block_words)
    # Rounding error is at most half a block per source, which bounds any source's allocation.
    margin = 1 + (eligible_sources.n_rows + 1) / max(n_blocks, 1)
    max_blocks_sql = f"ceil(target / {block_words} * {margin}D) + 1"
    available_blocks_sql = (
        f"({settings.max_epochs} * source_size + {block_words - 1}) DIV {block_words}"
    )
    chunk_size = settings.shard_blocks
    candidate_blocks = (
        eligible_sources.rows.selectExpr(
            "*", f"least({max_blocks_sql}, {available_blocks_sql}) - 1 AS last"
        )
        .selectExpr("*", f"explode(sequence(0, last, {chunk_size})) AS first")
        .repartition("source_rank", "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {chunk_size - 1}, last))) AS block",
        )
        .selectExpr(
            "source", "source_rank", "block", "-target / (2 * block + 1) AS priority"
        )
    )
    partial_block_rank = (
        n_blocks + count("*").over(global_cumulative_window(col("source_rank"))) - 1
    )
    partial_blocks = source_targets.filter(
        f"target < {block_words} AND round(target) > 0"
    ).select(
        "source", "source_rank", lit(0).alias("block"), partial_block_rank.alias("seat")
    )
    return save(
        global_rank(candidate_blocks, ["priority", "source_rank", "block"], "seat")
        .filter(f"seat < {n_blocks}")
        .select(*partial_blocks.columns)
        .union(partial_blocks)
        .groupBy(
            expr(f"seat DIV {settings.shard_blocks} AS shard"), "source", "source_rank"
        )
        .agg(expr("min(block) AS first_block"), expr("count(1) AS n_blocks"))
    ).rows


def _pieces(
    doc_offsets: DataFrame, quotas: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Fill each shard's quota with the next blocks of the source's shuffled stream."""
    quota_blocks_sql = "sequence(first_block, first_block + n_blocks - 1)"
    selected_blocks = quotas.selectExpr(
        "shard", "source_rank", f"explode({quota_blocks_sql}) AS block"
    )
    block_length_sql = f"least({block_words}, bigint(round(target)))"
    end_offset_sql = f"least(block * {block_words} + {block_length_sql} - start, size)"
    overlapping_blocks_sql = (
        f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
    )
    return (
        doc_offsets.filter("size > 0")
        .selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .selectExpr("*", "epoch * source_size + before AS start")
        .selectExpr("*", f"explode({overlapping_blocks_sql}) AS block")
        .join(selected_blocks, ["source_rank", "block"])
        .selectExpr("*", f"greatest(block * {block_words} - start, 0) AS first_word")
        .selectExpr("*", f"{end_offset_sql} - first_word AS n_words")
        .filter("n_words > 0")
    )


def repeat_documents(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the mix as whole documents, repeating each row zero or more times as planned.

    At most one document per source is partially selected, and is rounded to a whole number of
    copies. Rows with the same id and text each get their rounded mean copy count.
    """
    copy_counts = save(
        mix.documents.filter("size > 0")
        .groupBy(*KEY_COLUMNS)
        .agg(expr("int(round(avg(taken / size))) AS copies"))
        .filter("copies > 0")
    )
    temp_col = unused_column_name(docs)
    selected_docs = join_as_struct(
        docs,
        broadcast_if_small(copy_counts.rows, copy_counts.n_rows),
        temp_col,
        "inner",
    )
    return selected_docs.withColumn(
        temp_col, explode(sequence(lit(1), col(temp_col)["copies"]))
    ).drop(temp_col)
