"""Main text extraction from web pages using per-host wrapper induction."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
)

from graphgauge.llm.documents import unused_column_name
from graphgauge.llm.page_trees import parse_page
from graphgauge.llm.tasks import ROW_BYTES, map_rows, iter_rows, make_text_udf
from graphgauge.llm.wrappers import (
    TEMPLATE_MIN_PAGES,
    TEMPLATE_MIN_FRACTION,
    Slot,
    extract_article_text,
    iter_block_stats,
)
from graphgauge.plans.broadcast import can_broadcast, broadcast_if_small
from graphgauge.plans.scratch import ScratchTable, save, scratch_scope
from graphgauge.plans.skew import HotKeys

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
_PARTIAL_WRAPPER_SCHEMA = "host string, digest long, n_pages long, wrapper string"
# Block digests are unsigned, so they are offset by this value to fit Spark's signed longs.
_SIGN_BIT = 1 << 63

_parse_wrapper = lru_cache(128)(Slot.from_json)


def extract_host(url: str = "url") -> Column:
    """Return the lowercase host, or null if the URL has none."""
    return nullif(regexp_extract(lower(url), _HOST_PATTERN, 1), lit(""))


def induce_wrappers(pages: DataFrame, fan_in: int = 128) -> ScratchTable:
    """Return ``host, n_pages, wrapper``, induced from every page's ``url`` and ``html``.

    Only page outlines are shuffled, and duplicate articles count once. Outlines are first merged
    into one layout per host. Each task merges about ``fan_in`` of them, so a large host is reduced
    over several passes, never in a single task. Block statistics from all outlines are then
    aggregated per slot.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    host_pages = pages.select(extract_host().alias("host"), "html").dropna()
    with scratch_scope() as scope:
        outlines = save(
            map_rows(host_pages, _build_page_outlines, _PARTIAL_WRAPPER_SCHEMA)
            .groupBy("host", "digest")
            .agg(expr("sum(n_pages) AS n_pages"), expr("min(wrapper) AS wrapper"))
        ).rows
        layouts = _build_layouts(outlines, fan_in)
        layout_stats = layouts.rows.join(_sums(outlines, layouts), "host")
        wrappers = map_rows(
            layout_stats,
            _apply_layout_counts,
            "host string, n_pages long, wrapper string",
        )
        return scope.keep(_save_wrappers(wrappers))


def _save_wrappers(wrappers: DataFrame) -> ScratchTable:
    return save(wrappers, chars=F.sum(length("wrapper")))


def _join_wrappers(df: DataFrame, wrappers: ScratchTable) -> DataFrame:
    host_wrappers = wrappers.rows.select("host", "wrapper")
    n_narrow_rows = wrappers.n_rows + (wrappers.measured["chars"] or 0) // ROW_BYTES
    if can_broadcast(df.sparkSession, n_narrow_rows):
        return df.join(broadcast(host_wrappers), "host", "left")
    return HotKeys.of(df, "host").join(df, host_wrappers, "host", "left")


def _build_layouts(partial_wrappers: DataFrame, fan_in: int) -> ScratchTable:
    """Tree-reduce partial wrappers to one finalized wrapper per host, without statistics."""
    while True:
        part_counts = partial_wrappers.groupBy("host").agg(
            expr(f"ceil(count(1) / {fan_in}) AS n_parts")
        )
        large_hosts = save(part_counts.filter("n_parts > 1"))
        partitioned = (
            partial_wrappers.join(
                broadcast_if_small(large_hosts.rows, large_hosts.n_rows), "host", "left"
            )
            .withColumn("part", expr("coalesce(pmod(digest, n_parts), 0)"))
            .repartition("host", "part")
            .sortWithinPartitions("host", "part", "digest")
        )
        is_last = not large_hosts.n_rows
        layouts = _save_wrappers(
            map_rows(
                partitioned,
                partial(_merge_partial_wrappers, is_last=is_last),
                _PARTIAL_WRAPPER_SCHEMA,
            )
        )
        if is_last:
            return layouts
        partial_wrappers = layouts.rows


def _sums(outlines: DataFrame, layouts: ScratchTable) -> DataFrame:
    """Return ``host, sums``: page and character counts for every slot and template block."""
    joined = _join_wrappers(outlines.selectExpr("host", "wrapper AS outline"), layouts)
    schema = "host string, slot int, block long, chars long, link_chars long"
    agg_exprs = (
        "count(1) AS pages",
        "sum(chars) AS chars",
        "sum(link_chars) AS link_chars",
    )
    stats = save(
        map_rows(joined, _count_outline_blocks, schema)
        .groupBy("host", "slot", "block")
        .agg(*map(expr, agg_exprs))
        .filter(f"block IS NULL OR pages >= {TEMPLATE_MIN_PAGES}"),
        n_slots=count_if(isnull("block")),
    )
    slots = stats.rows.filter("block IS NULL").selectExpr(
        "host", "slot", "pages AS slot_pages"
    )
    return (
        stats.rows.join(
            broadcast_if_small(slots, stats.measured["n_slots"] or 0), ["host", "slot"]
        )
        .filter(col("pages") >= TEMPLATE_MIN_FRACTION * col("slot_pages"))
        .groupBy("host")
        .agg(expr("collect_list(array(slot, block, pages, chars, link_chars)) AS sums"))
        .selectExpr("host", "to_json(sort_array(sums)) AS sums")
    )


def _build_page_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for row in iter_rows(batches):
        page = parse_page(row["html"])
        digest = sum(
            block.digest for element in page.content() for block in element.blocks
        )
        outline = Slot.of(page).to_json()
        yield {
            "host": row["host"],
            "digest": digest % (1 << 63),
            "n_pages": 1,
            "wrapper": outline,
        }


def _merge_partial_wrappers(
    batches: Iterator[pa.RecordBatch], is_last: bool
) -> Iterator[dict]:
    for (host, part), rows in groupby(iter_rows(batches), itemgetter("host", "part")):
        first_row = next(rows)
        wrapper = Slot.from_json(first_row["wrapper"])
        n_pages = first_row["n_pages"]
        for row in rows:
            wrapper.absorb(Slot.from_json(row["wrapper"]))
            n_pages += row["n_pages"]
        wrapper.reduce_to_layout()
        if is_last:
            wrapper.settle()
        yield {
            "host": host,
            "digest": part,
            "n_pages": n_pages,
            "wrapper": wrapper.to_json(),
        }


def _count_outline_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for row in iter_rows(batches):
        host = row["host"]
        outline = Slot.from_json(row["outline"])
        for slot, digest, chars, link_chars in iter_block_stats(
            outline, _parse_wrapper(row["wrapper"])
        ):
            block = None if digest is None else digest - _SIGN_BIT
            yield {
                "host": host,
                "slot": slot,
                "block": block,
                "chars": chars,
                "link_chars": link_chars,
            }


def _apply_layout_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for row in iter_rows(batches):
        wrapper = Slot.from_json(row["wrapper"])
        slots = list(wrapper.walk())
        for slot_index, block, pages, chars, link_chars in json.loads(row["sums"]):
            slot = slots[slot_index]
            if block is None:
                slot.pages, slot.chars, slot.link_chars = pages, chars, link_chars
            else:
                slot.blocks[block + _SIGN_BIT] = pages, chars
        yield {
            "host": row["host"],
            "n_pages": row["n_pages"],
            "wrapper": wrapper.to_json(),
        }


def extract_main_text(
    pages: DataFrame, wrappers: ScratchTable | None = None
) -> DataFrame:
    """Add ``text``: the article's blocks in page order, one per line, with whitespace collapsed.

    Wrappers are induced from ``pages`` unless provided. A null ``html`` or a page without an
    article yields an empty string. A page with no host, or the only page on its host, is extracted
    using its own markup alone. Ties between equally weighted slots go to the earlier slot.
    Duplicate rows get the same text, and other columns pass through unless they are overwritten.
    """
    spark = pages.sparkSession
    wrappers = wrappers or induce_wrappers(pages)
    temp_col = unused_column_name(pages)
    host_pages = pages.select(
        struct("*").alias(temp_col), coalesce(extract_host(), lit("")).alias("host")
    )
    joined = _join_wrappers(host_pages, wrappers)
    extract_udf = make_text_udf(spark, _extract_texts, "string")
    flattened = joined.select(f"{temp_col}.*", col("wrapper").alias(temp_col))
    return flattened.withColumn("text", extract_udf("html", temp_col)).drop(temp_col)


def _extract_texts(pages: pa.Array, wrappers: pa.Array) -> pa.Array:
    texts = [
        extract_article_text(
            parse_page(html or ""), wrapper and _parse_wrapper(wrapper)
        )
        for html, wrapper in zip(pages.to_pylist(), wrappers.to_pylist())
    ]
    return pa.array(texts, pa.string())
