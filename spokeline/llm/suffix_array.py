"""Enhanced suffix array construction and maximal repeat search for the strings in a single task.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from spokeline.llm.texts import TextBuffer, expand_ranges, find_run_bounds

# Sentinel for suffixes whose preceding (left) bytes differ, or that have no preceding byte.
LEFT_DIVERSE = -1
_HASH_MULTIPLIER = 0x9E3779B5


class SuffixArray(NamedTuple):
    """Suffixes in lexicographic order, with their preceding bytes and longest common prefix (LCP) array.

    ``common_prefix`` is the length of each suffix's LCP with the previous suffix.
    """

    string: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    left: np.ndarray
    common_prefix: np.ndarray


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a cheap 32-bit hash of each sliding window of ``width`` bytes by doubling. Collisions are possible."""
    hashes = data.astype(np.uint32)
    buffer = np.empty(len(data), np.uint32)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        right = hashes[step:]
        merged = np.multiply(
            hashes[:-step],
            np.uint32(pow(_HASH_MULTIPLIER, covered, 1 << 32)),
            out=buffer[: len(right)],
        )
        merged += right
        hashes, buffer, covered = merged, hashes, covered + step
    hashes *= np.uint32(_HASH_MULTIPLIER)
    return hashes


def build_suffix_array(
    strings: TextBuffer, counts: np.ndarray, min_length: int
) -> SuffixArray:
    """Build a suffix array over short strings, where ``counts`` gives the number of copies of each string.

    Suffixes that cannot start a maximal repeat of at least ``min_length`` bytes are pruned first: those whose
    prefix of that length is unique, or shared only by suffixes with the same preceding byte. Hash collisions
    only reduce pruning; the sort order and LCP values are computed from the actual bytes.
    """
    position = expand_ranges(
        strings.offsets[:-1], np.maximum(np.diff(strings.offsets) - min_length + 1, 0)
    )
    row = strings.rows_at(position)
    left = np.where(
        position > strings.offsets[row],
        strings.bytes[position - 1].astype(np.int16),
        LEFT_DIVERSE,
    )
    prefix_hashes = window_hashes(strings.bytes, min_length)[position]
    # Packing the index into the low bits and sorting is faster than an argsort.
    hash_order = (
        np.sort(prefix_hashes.astype(np.int64) << 32 | np.arange(len(prefix_hashes)))
        & 0xFFFFFFFF
    )
    bounds = find_run_bounds(prefix_hashes[hash_order])
    min_left, max_left = (
        ufunc.reduceat(left[hash_order], bounds[:-1])
        for ufunc in (np.minimum, np.maximum)
    )
    is_repeat = np.add.reduceat(counts[row[hash_order]], bounds[:-1]) > 1
    keep_idx = hash_order[
        np.repeat(
            is_repeat & ((min_left != max_left) | (min_left == LEFT_DIVERSE)),
            np.diff(bounds),
        )
    ]
    position, row, left = position[keep_idx], row[keep_idx], left[keep_idx]

    length = strings.offsets[row + 1] - position
    width = int(length.max(initial=0)) + 1
    suffixes = sliding_window_view(np.pad(strings.bytes, (0, width)), width)[position]
    suffixes[np.arange(width) >= length[:, None]] = 0
    order = np.lexsort((length, suffixes.view(f"S{width}").ravel()))
    suffixes, length = suffixes[order], length[order]
    mismatches = suffixes[1:] != suffixes[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = np.minimum(mismatches.argmax(axis=1), np.minimum(length[1:], length[:-1]))
    offset = position - strings.offsets[row]
    return SuffixArray(row[order], offset[order], length, left[order], lcp)


def iter_maximal_repeats(
    array: SuffixArray, counts: np.ndarray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the length of each maximal repeat and the suffix array range containing its occurrences.

    Traverses the LCP interval tree bottom-up in a single pass using a stack. Every interval is
    right-maximal, and is a maximal repeat if its suffixes do not all share the same preceding byte.
    """
    next_lcps = np.append(array.common_prefix[1:], 0)[: len(array.length)]
    # Duplicates of a suffix form their own interval, unless an adjacent suffix shares all of its bytes.
    is_interval = (counts[array.string] > 1) & (
        array.length > np.maximum(array.common_prefix, next_lcps)
    )
    next_lcps[next_lcps < min_length] = 0
    leaves = zip(
        array.left.tolist(),
        array.length.tolist(),
        is_interval.tolist(),
        next_lcps.tolist(),
    )

    interval_stack = [[0, 0, LEFT_DIVERSE]]
    for rank, (left, length, is_leaf_interval, next_lcp) in enumerate(leaves):
        if is_leaf_interval and left == LEFT_DIVERSE:
            yield length, rank, rank + 1
        start_rank = rank
        while interval_stack[-1][0] > next_lcp:
            depth, start_rank, interval_left = interval_stack.pop()
            if left != interval_left:
                left = LEFT_DIVERSE
            if left == LEFT_DIVERSE:
                yield depth, start_rank, rank + 1
        if interval_stack[-1][0] < next_lcp:
            interval_stack.append([next_lcp, start_rank, left])
        elif interval_stack[-1][2] != left:
            interval_stack[-1][2] = LEFT_DIVERSE
