"""Compute packing patterns and their repeat counts from a histogram of item sizes.

Implements the non-negative least squares histogram packing of Krell et al., "Efficient sequence
packing without cross-contamination" (2021). Input size and cost depend only on the number of
distinct sizes, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PackingPattern:
    """A window layout with `sizes[size]` items of each size, used `repeats` times."""

    sizes: Counter[int]
    repeats: int


def plan_packing(histogram: np.ndarray, depth: int) -> list[PackingPattern]:
    """Return patterns that pack exactly `histogram[size]` items of each positive size.

    The window capacity is `len(histogram) - 1`. Least squares determines the repeat count of each
    pattern that fills a window with at most `depth` items. Items left over after rounding are
    packed greedily.
    """
    capacity = len(histogram) - 1
    candidates = np.array(list(enumerate_exact_packings(capacity, depth, capacity)))
    # Weight items by size, since small ones are easy to place afterwards.
    repeats = fit_pattern_counts(
        candidates, histogram, weights=np.arange(capacity + 1) / capacity
    )

    remaining = histogram.astype(np.int64)
    patterns = []

    def add_pattern(sizes: Counter[int], max_repeats: float = np.inf) -> None:
        if num_repeats := int(
            min(
                max_repeats,
                *(remaining[size] // count for size, count in sizes.items()),
            )
        ):
            patterns.append(PackingPattern(sizes, num_repeats))
            remaining[list(sizes)] -= num_repeats * np.array(list(sizes.values()))

    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        add_pattern(
            Counter(size for size in candidates[index].tolist() if size),
            round(repeats[index]),
        )
    while remaining[1:].any():
        add_pattern(_pack_greedily(remaining))
    return patterns


def enumerate_exact_packings(
    capacity: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield every non-increasing tuple of `depth` sizes up to `max_size` that sums to `capacity`.

    A size of 0 marks an empty slot.
    """
    if depth == 1:
        yield (capacity,)
        return
    for size in range(-(-capacity // depth), min(capacity, max_size) + 1):
        yield from (
            (size, *rest)
            for rest in enumerate_exact_packings(capacity - size, depth - 1, size)
        )


def fit_pattern_counts(
    patterns: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by weighted non-negative least squares.

    Uses the Lawson-Hanson active set method. It selects no more patterns than there are sizes, so
    the solution is robust to rounding. The design matrix is never materialised, since each pattern
    has only a few sizes.
    """
    squared_weights = weights**2
    rhs = (squared_weights * histogram)[patterns].sum(axis=1)
    selected = np.empty(0, int)
    counts = np.empty(0)
    gram = np.empty((0, 0))
    for _ in range(3 * len(histogram)):
        fitted = np.bincount(
            patterns[selected].ravel(), counts.repeat(patterns.shape[1]), len(histogram)
        )
        gain = (squared_weights * (histogram - fitted))[patterns.T].sum(axis=0)
        best = gain.argmax()
        if gain[best] <= _TOLERANCE * rhs.max():
            break
        selected = np.append(selected, best)
        counts = np.append(counts, 0.0)
        weighted_column = squared_weights * np.bincount(
            patterns[best], minlength=len(histogram)
        )
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = weighted_column[patterns[selected]].sum(axis=1)
        while (unconstrained := np.linalg.solve(gram, rhs[selected])).min() < 0:
            # Step towards the unconstrained solution until a count reaches zero, then drop its pattern.
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = counts[negative] / (counts[negative] - unconstrained[negative])
            keep_mask = np.arange(len(selected)) != negative[step_sizes.argmin()]
            counts = np.maximum(
                counts + step_sizes.min() * (unconstrained - counts), 0
            )[keep_mask]
            selected = selected[keep_mask]
            gram = gram[keep_mask][:, keep_mask]
        counts = unconstrained
    return np.bincount(selected, counts, len(patterns))


def _pack_greedily(remaining: np.ndarray) -> Counter[int]:
    """Fill one window with the largest remaining items that fit."""
    free_capacity = len(remaining) - 1
    sizes = Counter()
    for size in np.flatnonzero(remaining)[::-1].tolist():
        if 0 < size <= free_capacity:
            sizes[size] = min(int(remaining[size]), free_capacity // size)
            free_capacity -= size * sizes[size]
    return sizes
