"""Histogram-based bin packing, whose cost scales with bin capacity rather than the number of items.

``counts[size]`` is the number of items of each size from 0 to the capacity.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by ``bins`` bins. ``content`` holds ``(size, count)`` pairs in placement order."""

    bins: int
    content: tuple[tuple[int, int], ...]


def _best_pair_sum(sizes: np.ndarray, free_space: int) -> int:
    """Return the largest pair sum within ``free_space``. ``sizes`` must be ascending, and the first two must fit."""
    partner_indices = (
        np.minimum(
            np.searchsorted(sizes, free_space - sizes, "right"), np.arange(len(sizes))
        )
        - 1
    )
    return int((sizes + sizes[partner_indices])[partner_indices >= 0].max())


def find_dominant_set(
    candidate_counts: np.ndarray, free_space: int
) -> list[int] | None:
    """Return the item sizes of a dominant set for a bin's ``free_space``, or None if dominance cannot be proved.

    A set dominates another if the other can be partitioned into subsets that each fit in place of one of its items,
    so swapping them never requires an extra bin. Only sets of up to two items are checked (Martello and Toth 1990).
    """
    sizes = np.repeat(
        np.arange(free_space + 1), np.minimum(candidate_counts[: free_space + 1], 3)
    )
    if not len(sizes):
        return []
    largest = int(sizes[-1])

    def can_fit(sorted_sizes: np.ndarray, count: int) -> bool:
        return len(sorted_sizes) >= count and sorted_sizes[:count].sum() <= free_space

    if largest == free_space or not can_fit(sizes, 2):
        return [largest]
    if can_fit(sizes, 3):
        return None
    if largest >= _best_pair_sum(sizes, free_space):
        return [largest]
    partner_sizes = sizes[:-1][sizes[:-1] <= free_space - largest]
    if len(partner_sizes) and not can_fit(sizes[sizes > partner_sizes[-1]], 2):
        return [largest, int(partner_sizes[-1])]
    return None


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[PackingPattern], np.ndarray]:
    """Return patterns that belong to some optimal packing, and the histogram of remaining items.

    Removing items only eliminates competing sets, so a dominant set is reused until its items run out.
    """
    capacity = len(counts) - 1
    remaining = counts.copy()
    fixed_patterns = []
    while True:
        previous_pattern_count = len(fixed_patterns)
        for size in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[size]:
                candidate_counts = remaining.copy()
                candidate_counts[size] -= 1
                dominant_set = find_dominant_set(candidate_counts, capacity - size)
                if dominant_set is None:
                    break
                content = Counter([size, *dominant_set])
                num_bins = int(
                    min(
                        remaining[item_size] // count
                        for item_size, count in content.items()
                    )
                )
                remaining[list(content)] -= num_bins * np.array(list(content.values()))
                fixed_patterns.append(PackingPattern(num_bins, tuple(content.items())))
        if len(fixed_patterns) == previous_pattern_count:
            return fixed_patterns, remaining


def best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Assign each item, largest first, to the fullest bin with enough space. Identical bins are filled in one step."""
    capacity = len(counts) - 1
    open_bins: list[tuple[int, PackingPattern]] = []
    for size in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[size])
        while remaining:
            index = bisect_left(open_bins, (size,))
            free_space, (num_bins, content) = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (capacity, PackingPattern(remaining, ()))
            )
            items_per_bin = min(free_space // size, remaining)
            num_filled = min(num_bins, remaining // items_per_bin)
            insort(
                open_bins,
                (
                    free_space - items_per_bin * size,
                    PackingPattern(num_filled, (*content, (size, items_per_bin))),
                ),
            )
            if content and num_filled < num_bins:
                insort(
                    open_bins,
                    (free_space, PackingPattern(num_bins - num_filled, content)),
                )
            remaining -= num_filled * items_per_bin
    return [pattern for _, pattern in open_bins]


def pack_histogram(counts: np.ndarray) -> list[PackingPattern]:
    """Apply dominance reduction, then pack the remaining items with best-fit decreasing."""
    fixed_patterns, remaining = reduce_by_dominance(counts)
    return fixed_patterns + best_fit_decreasing(remaining)
