"""Bin packing on a size histogram: Martello and Toth's dominance reduction, then best-fit decreasing.

Items of equal size are interchangeable, so bins are represented as patterns with a count.
Time and memory depend only on the capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of ``n_bins`` identical bins whose ``contents`` are ``(size, count)`` pairs."""

    contents: tuple[tuple[int, int], ...]
    n_bins: int

    @property
    def load(self) -> int:
        return sum(size * count for size, count in self.contents)


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Return bin patterns containing exactly the items in ``histogram``. Sizes must be from 1 to ``capacity``."""
    fixed_patterns, remaining_histogram = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_histogram, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bins of up to three items that belong to an optimal packing, and a histogram of the remaining items.

    Set A dominates set B if B can be partitioned into subsets that are each no larger than a distinct
    item of A. A set that dominates all other feasible sets containing the same item can be fixed without
    losing optimality. Removing items preserves dominance, so a pattern is repeated until its items run out.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_patterns: list[BinPattern] = []
    prev_n_patterns = -1
    while prev_n_patterns < len(fixed_patterns):
        prev_n_patterns = len(fixed_patterns)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[size]
                and (completion := _find_dominant_completion(counts, size, capacity))
                is not None
            ):
                contents = Counter([size, *completion])
                n_bins = min(
                    int(counts[item_size]) // count
                    for item_size, count in contents.items()
                )
                counts[list(contents)] -= n_bins * np.array(list(contents.values()))
                fixed_patterns.append(BinPattern(tuple(contents.items()), n_bins))
    return fixed_patterns, {
        size: int(counts[size]) for size in np.flatnonzero(counts).tolist()
    }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Assign each item, in descending size order, to the fullest bin it fits in."""

    def get_free_space(pattern: BinPattern) -> int:
        return capacity - pattern.load

    # Sorted by free space. The last pattern is a sentinel with more empty bins than can be used.
    patterns = [BinPattern((), sum(histogram.values()) + 1)]
    for size, n_items in sorted(histogram.items(), reverse=True):
        while n_items:
            best_fit = patterns.pop(bisect_left(patterns, size, key=get_free_space))
            # The chosen bin remains the best fit as long as another item of this size fits.
            items_per_bin = min(get_free_space(best_fit) // size, n_items)
            n_bins = min(best_fit.n_bins, n_items // items_per_bin)
            insort(
                patterns,
                BinPattern((*best_fit.contents, (size, items_per_bin)), n_bins),
                key=get_free_space,
            )
            if n_bins < best_fit.n_bins:
                insort(
                    patterns,
                    BinPattern(best_fit.contents, best_fit.n_bins - n_bins),
                    key=get_free_space,
                )
            n_items -= n_bins * items_per_bin
    return patterns[:-1]


def _find_dominant_completion(
    counts: np.ndarray, size: int, capacity: int
) -> list[int] | None:
    """Return the item sizes that optimally complete a bin with an item of ``size``, or None if not provable."""
    free_space = capacity - size
    sizes = np.arange(free_space + 1)
    # Other items that fit, in ascending order. The checks below need at most three items per size.
    candidates = np.repeat(
        sizes, np.minimum(counts[: free_space + 1] - (sizes == size), 3)
    )
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    if largest == free_space:
        return [largest]
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None

    # At most two more items fit. Pair each candidate with the largest preceding one that also fits.
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    larger = candidates[pair_indices >= 0]
    smaller = candidates[pair_indices[pair_indices >= 0]]
    if np.all(larger + smaller <= largest):
        return [largest]
    if pair_indices[-1] >= 0 and np.all(
        (smaller <= smaller[-1]) | (larger + smaller <= largest)
    ):
        return [largest, int(smaller[-1])]
    return None
