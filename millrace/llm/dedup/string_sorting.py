"""Vectorized multikey quicksort for strings stored in a single buffer.

Follows Bentley and Sedgewick, "Fast algorithms for sorting and searching strings" (1997), treating
each eight-byte word as one character. Every pass partitions all unsorted groups at once, so the
sort takes a few dozen array operations instead of a recursive call per group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from millrace.llm.common.arrays import counts_to_offsets, ragged_range

WORD_BYTES = 8


def word_offsets(start: int, end: int) -> list[int]:
    """Return the offsets of the words covering `[start, end)`. The last two words may overlap."""
    return [*range(start, end - WORD_BYTES, WORD_BYTES), end - WORD_BYTES]


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, key_offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings formed by the words at `key_offsets` from each start.

    Returns the stable sort order and a mask of the sorted positions whose string differs from the
    previous one.
    """
    order = np.empty(len(starts), np.int64)
    is_first = np.zeros(len(starts), bool)
    if not len(starts):
        return order, is_first
    word_view = np.ndarray(len(data) - WORD_BYTES + 1, ">u8", data, strides=1)
    key_offsets = np.asarray(key_offsets)
    rng = np.random.default_rng(0)

    # Track the unsorted strings, arranged by group, and their current words. For each group, track
    # its size, its start in the output order, and the number of leading words its strings share.
    indices = np.arange(len(starts))
    keys = word_view[starts + key_offsets[0]].astype(np.uint64)
    sizes = np.array([len(starts)])
    positions = np.zeros(1, int)
    depths = np.zeros(1, int)
    while len(indices):
        group_starts = counts_to_offsets(sizes)[:-1]
        pivots = keys[group_starts + rng.integers(sizes)].repeat(sizes)
        is_less, is_greater = keys < pivots, keys > pivots
        num_less, num_greater = (
            np.add.reduceat(mask, group_starts, dtype=int)
            for mask in (is_less, is_greater)
        )
        partitions = [
            np.flatnonzero(mask)
            for mask in (is_less, is_greater, ~(is_less | is_greater))
        ]
        permutation = np.concatenate(partitions)

        positions = np.concatenate(
            [positions, positions + sizes - num_greater, positions + num_less]
        )
        sizes = np.concatenate([num_less, num_greater, sizes - num_less - num_greater])
        depths = np.concatenate([depths, depths, depths + 1])
        is_active_group = (sizes > 1) & (depths < len(key_offsets))
        finished = np.flatnonzero(~is_active_group & (sizes > 0))
        is_active_item = is_active_group.repeat(sizes)
        order[ragged_range(positions[finished], sizes[finished])] = indices[
            permutation[~is_active_item]
        ]
        is_first[positions[finished]] = True

        num_unequal = np.count_nonzero(
            is_active_item[: len(permutation) - len(partitions[2])]
        )
        permutation = permutation[is_active_item]
        indices = indices[permutation]
        keys = keys[permutation]
        sizes = sizes[is_active_group]
        positions = positions[is_active_group]
        depths = depths[is_active_group]
        next_offsets = key_offsets[depths].repeat(sizes)[num_unequal:]
        keys[num_unequal:] = word_view[starts[indices[num_unequal:]] + next_offsets]
    return order, is_first
