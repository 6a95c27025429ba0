"""Suffix arrays and Burrows-Wheeler transforms for size-limited texts within a single task."""

from __future__ import annotations

import numpy as np

from graphgauge.llm.arrays import lengths_to_offsets, concat_ranges

# Two ranks and a position are packed into one 64-bit sort key.
_RANK_BITS = 21
MAX_INPUT_BYTES = (1 << _RANK_BITS) - 1


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix positions, sorted by at least the first ``depth`` bytes, empty suffix first.

    Uses prefix doubling: each pass doubles the sorted prefix length (Manber and Myers, 1993).
    """
    if len(data) > MAX_INPUT_BYTES:
        raise ValueError(f"one index holds at most {MAX_INPUT_BYTES} bytes")
    size, prefix_length = len(data) + 1, 4
    symbols = np.concatenate(
        [data.astype(np.int64) + 1, np.zeros(prefix_length, np.int64)]
    )
    keys = symbols[:-3] << 27 | symbols[1:-2] << 18 | symbols[2:-1] << 9 | symbols[3:]
    positions = np.arange(size)
    while True:
        keys <<= _RANK_BITS
        keys |= positions
        keys.sort()
        suffix_array = keys & MAX_INPUT_BYTES
        if prefix_length >= depth:
            return suffix_array
        keys >>= _RANK_BITS
        ranks = np.zeros(size + prefix_length, np.int64)
        ranks[suffix_array] = lengths_to_offsets(keys[1:] != keys[:-1])
        if ranks[suffix_array[-1]] == size - 1:
            return suffix_array
        keys = ranks[:size] << _RANK_BITS | ranks[prefix_length:]
        prefix_length *= 2


def build_bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the longest common prefix (LCP) array, with values capped at ``max_lcp``.

    Only the Burrows-Wheeler transform ``bwt`` is read. Suffixes that share a prefix form an
    interval in it. Each pass extends all intervals of the current prefix length backwards by one
    symbol. If a new interval ends at an unset LCP entry, that entry is set to the current length,
    and only those intervals are extended further (Beller, Gog, Ohlebusch and Schnattinger, 2013).
    Values are thus assigned in increasing order, so any entry left unset is at least ``max_lcp``.
    """
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable").astype(np.int32)
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[by_symbol] = np.arange(size, dtype=np.int32)
    # A symbol's previous and next occurrences identify its first and last one in any interval.
    same_symbol = np.flatnonzero(np.diff(bwt[by_symbol]) == 0)
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[by_symbol[same_symbol + 1]] = by_symbol[same_symbol]
    next_occurrence[by_symbol[same_symbol]] = by_symbol[same_symbol + 1]

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, widths)]]
        )
        ends = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(ends, widths)]])
            + 1
        )
        is_unset = lcp[ends] == max_lcp
        starts, ends = starts[is_unset], ends[is_unset]
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:size]


def window_class_ids(data: np.ndarray, length: int) -> np.ndarray:
    """Return an id per position; ids are equal if and only if the next ``length`` bytes match."""
    suffix_array = build_suffix_array(data, length)
    bwt = np.append(data.astype(np.int16) + 1, np.int16(0))[suffix_array - 1]
    class_ids = np.empty(len(suffix_array), np.int64)
    class_ids[suffix_array] = (
        np.cumsum(build_bounded_lcp_array(bwt, length) < length) - 1
    )
    return class_ids[:-1]
