"""Per-task computations for ``repeats``: text anchors and suffix arrays over small groups of fragments.

A *window* is a substring of the minimum repeat length. Its *anchor* (minimizer) is the shorter substring within
it that has the lowest hash, so equal windows have equal anchors (Schleimer et al., "Winnowing", 2003).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from medtally.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    to_byte_buffer,
    run_offsets,
    mix64,
    to_struct_array,
)

# Window states: a duplicate of an earlier window, the first of several occurrences, or the only occurrence.
LATER, FIRST, UNIQUE = 0, 1, 2

ANCHORED_RUNS_SCHEMA = "array<struct<anchor: bigint, start: int, windows: int>>"

_BLOCK_BYTES = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


def anchored_runs(texts: pa.Array, window: int, anchor_length: int) -> pa.Array:
    """Group each text's windows into consecutive runs that share an anchor position."""
    data, offsets = to_byte_buffer(texts)
    block_runs = [np.empty((4, 0), np.int64)]
    for block_start in range(0, len(data) - window + 1, _BLOCK_BYTES):
        hashes = _hash_substrings(
            data[block_start : block_start + _BLOCK_BYTES + window - 1], anchor_length
        )
        minimizer_positions = _find_minimizer_positions(
            hashes, window - anchor_length + 1
        )
        runs = run_offsets(minimizer_positions)
        anchor_positions = minimizer_positions[runs[:-1]]
        text_ids = np.searchsorted(offsets, block_start + anchor_positions, "right") - 1
        start = np.maximum(block_start + runs[:-1], offsets[text_ids])
        stop = np.minimum(block_start + runs[1:], offsets[text_ids + 1] - window + 1)
        columns = [
            text_ids,
            hashes[anchor_positions].view(np.int64),
            start - offsets[text_ids],
            stop - start,
        ]
        block_runs.append(np.stack(columns)[:, start < stop])
    text_ids, anchor, start, window_counts = np.concatenate(block_runs, axis=1)
    runs = to_struct_array(
        anchor=anchor,
        start=start.astype(np.int32),
        windows=window_counts.astype(np.int32),
    )
    return to_list_array(runs, np.searchsorted(text_ids, np.arange(len(texts) + 1)))


def classify_windows(
    fragments: pa.Array, copy_counts: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Classify each window as ``LATER``, ``FIRST`` or ``UNIQUE`` within ``fragments``, given in corpus order.

    Returns runs of windows as four arrays: fragment index, offset in the fragment, window count and state.
    """
    data, offsets = to_byte_buffer(fragments)
    lengths = np.diff(offsets)
    window_counts = lengths - window + 1
    fragment_ids = offsets_to_segment_ids(lengths_to_offsets(window_counts))
    window_offsets = concat_ranges(np.zeros_like(window_counts), window_counts)

    width = int(lengths.max())
    padded = np.zeros((len(lengths), 2 * width - window), np.uint8)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = data
    suffix_array, lcp = build_suffix_array(
        sliding_window_view(padded, width, axis=1)[fragment_ids, window_offsets]
    )

    is_repeated = copy_counts[fragment_ids] > 1
    is_repeated[suffix_array] |= np.maximum(lcp[:-1], lcp[1:]) >= window
    state = np.where(is_repeated, FIRST, UNIQUE).astype(np.int32)
    state[
        longest_previous_factors(suffix_array, np.where(lcp >= window, lcp, 0))
        >= window
    ] = LATER
    runs = run_offsets(fragment_ids, state)
    return (
        fragment_ids[runs[:-1]],
        window_offsets[runs[:-1]],
        np.diff(runs),
        state[runs[:-1]],
    )


def build_suffix_array(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes, given as padded rows of bytes.

    Returns the suffix array and the LCP array, which holds the length of the longest common prefix of each
    suffix and its predecessor in sorted order. The LCP array starts with a zero and has an extra trailing zero.
    """
    width = suffixes.shape[1]
    suffix_array = np.argsort(suffixes.view(f"V{width}").ravel())
    sorted_suffixes = suffixes[suffix_array]
    mismatches = np.ones((len(suffix_array) + 1, width + 1), bool)
    np.not_equal(sorted_suffixes[1:], sorted_suffixes[:-1], out=mismatches[1:-1, :-1])
    return suffix_array, mismatches.argmax(axis=1)


def longest_previous_factors(suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the length of the longest substring at each position that also starts at an earlier position.

    The best match is at the previous or the next smaller position in suffix order (Crochemore and Ilie,
    "Computing Longest Previous Factor in linear time and applications", 2008).
    """
    previous_lcp = _lcp_with_previous_smaller(suffix_array, lcp[:-1])
    next_lcp = _lcp_with_previous_smaller(suffix_array[::-1], lcp[:0:-1])[::-1]
    factors = np.empty_like(suffix_array)
    factors[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return factors


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Compute each suffix's LCP with the nearest preceding suffix at a smaller position, using pointer jumping."""
    predecessors = np.arange(-1, len(positions) - 1)
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths)
    while len(
        active := active[
            (match_lengths[active] > 0)
            & (positions[predecessors[active]] > positions[active])
        ]
    ):
        skipped = predecessors[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        predecessors[active] = predecessors[skipped]
    return match_lengths


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by prefix doubling, starting from 8-byte words if they fit."""
    prefix_length = 8 if length >= 8 else 1
    hashes = np.ndarray(
        len(data) - prefix_length + 1, f"<u{prefix_length}", data, strides=(1,)
    ).astype(np.uint64)
    while prefix_length < length:
        step = min(prefix_length, length - prefix_length)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        prefix_length = prefix_length + step
    return hashes * GOLDEN_RATIO_64


def _find_minimizer_positions(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the sliding argmin over ``span`` hashes, comparing high bits only. Ties go to the first position."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_span = 1
    while current_span < span:
        step = min(current_span, span - current_span)
        minima = np.minimum(minima[:-step], minima[step:])
        current_span = current_span + step
    return (minima & _POSITION_MASK).view(np.int64)
