"""Exact substring deduplication: remove every span that already occurred earlier in the corpus.

A *window* is a substring of the minimum length. A large corpus does not fit in a single suffix
array, so the windows are first partitioned into small groups that can be indexed independently:

1. Each window selects an *anchor*, a substring chosen by content alone (a minimizer), so equal
   windows have equal anchors. Adjacent windows usually share an anchor and form a *segment*.
2. Only segment hashes are shuffled. A segment with a unique anchor contains no duplicates, and
   identical segments are deduplicated to their earliest occurrence. The remaining segments are
   their anchor's *variants*.
3. The variants' bytes are grouped by anchor and packed into Burrows-Wheeler transforms, where
   interval expansion up to the minimum length finds the equal windows.
4. If an anchor has too many variants for one index, they are split again with longer anchors.

Identical segments are detected by two 64-bit hashes, one of the anchor and one of the full segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from graphgauge.llm import arrays
from graphgauge.llm.documents import (
    KEY_COLUMNS,
    SAMPLE_FRACTION,
    join_as_struct,
    key_columns,
    filter_duplicate_keys,
    save_coalesced,
    text_or_empty,
    unused_column_name,
)
from graphgauge.llm.suffixes import MAX_INPUT_BYTES, window_class_ids
from graphgauge.llm.tasks import (
    BATCH_BYTES,
    freeing_shuffles,
    map_batches,
    make_text_udf,
    rebatch_by_key,
)
from graphgauge.plans.scratch import ScratchTable, save, scratch_scope

_MIN_ANCHOR_BYTES = 8
_MAX_WINDOW_BYTES = MAX_INPUT_BYTES // 8
_POSITION_MASK = np.uint64((1 << 24) - 1)
_INDEX_BYTES = 1 << 18
_RUN_SCHEMA = "doc long, version long, start int, n_windows int"


def remove_repeated_spans(
    docs: DataFrame, min_length: int = 100, index_bytes: int = _INDEX_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs earlier.

    An earlier occurrence starts in a document with a smaller id, or at a lower offset in the same
    document. Substrings are matched against the original input and never cross document boundaries.
    Adds ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed ranges, as ``start, end`` byte
    offsets), ``kept_bytes`` and ``kept_text``. ``kept_text`` also drops any multi-byte character
    split by a span boundary.

    Null text is treated as empty. Rows with the same id and text count as one document and get the
    same result; null ids sort last, and a hash of the text breaks ties between equal ids. Other
    columns pass through unless they are overwritten. ``index_bytes`` sets the size of each index
    and does not affect the result.
    """
    if not _MIN_ANCHOR_BYTES <= min_length <= _MAX_WINDOW_BYTES:
        raise ValueError(
            f"min_length must lie between {_MIN_ANCHOR_BYTES} and {_MAX_WINDOW_BYTES}"
        )
    if not 0 < index_bytes <= MAX_INPUT_BYTES:
        raise ValueError(f"index_bytes must lie between 1 and {MAX_INPUT_BYTES}")
    spark, text = docs.sparkSession, text_or_empty()
    with freeing_shuffles(spark), scratch_scope() as scope:
        fragments = docs.select(
            *key_columns(), lit(0).alias("base"), text.alias("bytes")
        )
        runs = reduce(
            DataFrame.unionByName,
            _find_repeated_runs(fragments, min_length, index_bytes),
        )
        duplicate_spans = scope.keep(_merge_runs(runs, min_length))

    spans_col = unused_column_name(docs)
    annotated = join_as_struct(docs, duplicate_spans.rows, spans_col)
    starts = col(spans_col)["starts"]
    ends = col(spans_col)["ends"]
    remove_spans_udf = make_text_udf(spark, _remove_spans, "bytes binary, text string")
    deduped_col = unused_column_name(annotated)
    annotated = annotated.withColumn(
        deduped_col, remove_spans_udf(when(starts.isNotNull(), text), starts, ends)
    )
    kept_bytes = when(starts.isNull(), text.cast("binary")).otherwise(
        col(deduped_col)["bytes"]
    )
    return annotated.withColumns(
        {
            "n_bytes": octet_length(text).cast("long"),
            "n_removed": (octet_length(text) - octet_length(kept_bytes)).cast("long"),
            "spans": coalesce(
                arrays_zip(starts.alias("start"), ends.alias("end")), array()
            ),
            "kept_bytes": kept_bytes,
            "kept_text": when(starts.isNull(), text).otherwise(
                col(deduped_col)["text"]
            ),
        }
    ).drop(spans_col, deduped_col)


def _find_repeated_runs(
    fragments: DataFrame, window: int, index_bytes: int
) -> Iterator[DataFrame]:
    """Yield runs of consecutive windows that also occur earlier.

    The ``base`` column is each fragment's byte offset within its document.
    """
    max_variants = index_bytes // (2 * window)
    anchor_lengths = {
        max(_MIN_ANCHOR_BYTES, length)
        for length in (window // 3, window * 4 // 5, window)
    }
    for anchor in sorted(anchor_lengths):
        to_segments = partial(
            map_batches,
            compute=partial(_split_segments, window=window, anchor=anchor),
            schema=f"{_RUN_SCHEMA}, base int, anchor long, digest long",
        )
        sample = to_segments(fragments.sample(SAMPLE_FRACTION, seed=0))
        candidates = save(
            filter_duplicate_keys(to_segments(fragments), "anchor", sample)
        )
        first_occurrence = F.min(
            struct(*KEY_COLUMNS, "start", "n_windows", "base")
        ).alias("first")
        distinct_segments = (
            candidates.rows.groupBy("anchor", "digest")
            .agg(first_occurrence)
            .select("anchor", "first.*")
        )
        earliest_segments = save_coalesced(distinct_segments, candidates.n_rows)
        duplicates = candidates.rows.join(
            earliest_segments.rows, [*KEY_COLUMNS, "start"], "left_anti"
        )
        yield duplicates.select(*KEY_COLUMNS, "start", "n_windows")

        variants = (
            _fetch_variants(fragments, earliest_segments, window)
            if anchor < window
            else None
        )
        if variants is None:
            return
        sorted_variants = (
            variants.rows.filter(col("n_variants") <= max_variants)
            .repartition("anchor")
            .sortWithinPartitions("anchor", *KEY_COLUMNS, "base")
        )
        yield map_batches(
            sorted_variants,
            partial(_search_variants, window=window, index_bytes=index_bytes),
            _RUN_SCHEMA,
        )
        if variants.measured["largest"] <= max_variants:
            return
        fragments = variants.rows.filter(col("n_variants") > max_variants).select(
            *fragments.columns
        )


def _split_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch_data, row_offsets = arrays.from_binary(batch["bytes"])
        # Process long texts in chunks, which overlap so that every window falls in exactly one.
        n_windows = np.maximum(np.diff(row_offsets) - window + 1, 0)
        n_chunks = -(-n_windows // BATCH_BYTES)
        row_indices = arrays.parent_indices(arrays.lengths_to_offsets(n_chunks))
        offsets_in_row = (
            arrays.concat_ranges(np.zeros_like(n_chunks), n_chunks) * BATCH_BYTES
        )
        chunk_starts = row_offsets[row_indices] + offsets_in_row
        lengths = (
            np.minimum(n_windows[row_indices] - offsets_in_row, BATCH_BYTES)
            + window
            - 1
        )
        for lo, hi in arrays.iter_batch_ranges(
            arrays.lengths_to_offsets(lengths), BATCH_BYTES
        ):
            data = np.concatenate(
                [batch_data[chunk_starts[i] :][: lengths[i]] for i in range(lo, hi)]
            )
            offsets = arrays.lengths_to_offsets(lengths[lo:hi])
            starts, counts, anchor_starts = _find_segments(
                data, offsets, window, anchor
            )
            chunk_indices = np.searchsorted(offsets, starts, "right") - 1
            keys = batch.select([*KEY_COLUMNS, "base"]).take(
                row_indices[lo + chunk_indices]
            )
            starts_in_doc = (
                keys["base"].to_numpy()
                + offsets_in_row[lo + chunk_indices]
                + starts
                - offsets[chunk_indices]
            )
            hash_spans = partial(arrays.hash_spans, data)
            yield pa.record_batch(
                {
                    "doc": keys["doc"],
                    "version": keys["version"],
                    "start": starts_in_doc.astype(np.int32),
                    "n_windows": counts.astype(np.int32),
                    "base": keys["base"],
                    "anchor": hash_spans(
                        anchor_starts, np.full_like(anchor_starts, anchor)
                    ).view(np.int64),
                    "digest": hash_spans(starts, counts + window - 1).view(np.int64),
                }
            )


def _find_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, window count and anchor position of each segment.

    A window's anchor is the substring whose first eight bytes have the lowest hash. Ties go to the
    leftmost substring.
    """
    minimizers = arrays.sliding_uint64(data) * arrays.GOLDEN_RATIO_64
    minimizers &= ~_POSITION_MASK
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    n_compared, n_candidates = 1, window - anchor + 1
    while n_compared < n_candidates:
        step = min(n_compared, n_candidates - n_compared)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_compared += step
    start_limits = offsets[1:] - window + 1
    boundaries = np.sort(
        np.concatenate([arrays.run_starts(minimizers), offsets, start_limits])
    )
    boundaries = boundaries[arrays.run_starts(boundaries)]
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    in_bounds = starts < start_limits[np.searchsorted(offsets, starts, "right") - 1]
    return (
        starts[in_bounds],
        counts[in_bounds],
        (minimizers[starts[in_bounds]] & _POSITION_MASK).astype(np.int64),
    )


def _fetch_variants(
    fragments: DataFrame, earliest_segments: ScratchTable, window: int
) -> ScratchTable | None:
    """Return the bytes of the distinct segments that share an anchor, or None if there are none."""
    variant_counts = earliest_segments.rows.groupBy("anchor").agg(
        expr("count(1) AS n_variants")
    )
    variant_counts = save_coalesced(
        variant_counts.filter("n_variants > 1"), earliest_segments.n_rows
    )
    if not variant_counts.n_rows:
        return None
    segments_by_fragment = save_coalesced(
        earliest_segments.rows.join(variant_counts.rows, "anchor")
        .groupBy(*KEY_COLUMNS, "base")
        .agg(
            expr(
                "collect_list(struct(anchor, n_variants, start, n_windows)) AS segments"
            )
        ),
        earliest_segments.n_rows,
    )
    matched_fragments = fragments.join(
        segments_by_fragment.rows, [*KEY_COLUMNS, "base"]
    )
    schema = (
        "doc long, version long, base int, bytes binary, anchor long, n_variants long"
    )
    variants = map_batches(
        matched_fragments, partial(_extract_segment_bytes, window=window), schema
    )
    return save_coalesced(
        variants.distinct(), earliest_segments.n_rows, largest=F.max("n_variants")
    )


def _extract_segment_bytes(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = arrays.from_binary(batch["bytes"])
        segments = batch["segments"].flatten()
        row_indices = batch["segments"].value_parent_indices().to_numpy()
        offset_deltas = offsets[:-1] - batch["base"].to_numpy()
        starts = segments.field("start").to_numpy() + offset_deltas[row_indices]
        lengths = segments.field("n_windows").to_numpy() + window - 1
        for bounds in arrays.iter_batch_ranges(
            arrays.lengths_to_offsets(lengths), BATCH_BYTES
        ):
            batch_slice = slice(*bounds)
            segment_bytes = data[
                arrays.concat_ranges(starts[batch_slice], lengths[batch_slice])
            ]
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(row_indices[batch_slice])
                        for name in KEY_COLUMNS
                    },
                    "base": segments.field("start")[batch_slice],
                    "bytes": arrays.to_binary(
                        segment_bytes, arrays.lengths_to_offsets(lengths[batch_slice])
                    ),
                    **{
                        name: segments.field(name)[batch_slice]
                        for name in ("anchor", "n_variants")
                    },
                }
            )


def _search_variants(
    batches: Iterator[pa.RecordBatch], window: int, index_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Find runs of duplicate windows, indexing all variants of an anchor together.

    The input must be grouped by anchor and sorted with the earliest variant first.
    """
    for batch in rebatch_by_key(batches, "anchor"):
        group_bounds = np.append(
            arrays.run_starts(batch["anchor"].to_numpy()), len(batch)
        )
        group_byte_offsets = arrays.from_binary(batch["bytes"])[1][group_bounds]
        for lo, hi in arrays.iter_batch_ranges(group_byte_offsets, index_bytes):
            variants = batch[group_bounds[lo] : group_bounds[hi]]
            data, offsets = arrays.from_binary(variants["bytes"])
            window_starts = arrays.concat_ranges(
                offsets[:-1], np.diff(offsets) - window + 1
            )
            class_ids = window_class_ids(data, window)[window_starts]
            first_occurrence = np.full(len(data) + 1, len(data))
            np.minimum.at(first_occurrence, class_ids, window_starts)
            is_duplicate = np.zeros(len(data), bool)
            is_duplicate[window_starts] = first_occurrence[class_ids] < window_starts
            starts, counts = arrays.find_true_runs(is_duplicate, offsets)
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            starts_in_doc = (
                variants["base"].to_numpy()[row_indices] + starts - offsets[row_indices]
            )
            yield pa.record_batch(
                {
                    **{name: variants[name].take(row_indices) for name in KEY_COLUMNS},
                    "start": starts_in_doc.astype(np.int32),
                    "n_windows": counts.astype(np.int32),
                }
            )


def _merge_runs(runs: DataFrame, window: int) -> ScratchTable:
    """Merge runs whose byte ranges overlap or are adjacent.

    No window belongs to two runs, so sorting the runs by start also sorts them by end.
    """
    byte_range = expr(f"struct(start, start + n_windows + {window - 1} AS end)")
    return save(
        runs.groupBy(*KEY_COLUMNS)
        .agg(sort_array(collect_set(byte_range)).alias("runs"))
        .selectExpr(
            *KEY_COLUMNS,
            "filter(runs, (r, i) -> (get(runs, i - 1).end >= r.start) IS NOT TRUE).start AS starts",
            "filter(runs, (r, i) -> (get(runs, i + 1).start <= r.end) IS NOT TRUE).end AS ends",
        )
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    kept_bytes, kept_texts = [], []
    columns = texts.cast(pa.binary()), starts, ends
    for text, span_starts, span_ends in zip(
        *(column.to_pylist() for column in columns)
    ):
        parts = (
            [text[lo:hi] for lo, hi in zip([0, *span_ends], [*span_starts, None])]
            if span_starts
            else []
        )
        kept_bytes.append(b"".join(parts))
        kept_texts.append("".join(part.decode(errors="ignore") for part in parts))
    return arrays.to_struct(
        bytes=pa.array(kept_bytes, pa.binary()), text=pa.array(kept_texts, pa.string())
    )
