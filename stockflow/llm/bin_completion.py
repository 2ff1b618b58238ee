"""Bin packing by bin completion (Korf, 2003) on a histogram of item lengths.

Items of equal length are interchangeable, so ``counts[length]`` fully describes the problem for
any number of items. A solution is a short list of packing patterns, each with its bin count.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MAX_STEPS = 100_000

# Every this many levels, complete the partial solution with best fit to get a candidate incumbent.
_BEST_FIT_INTERVAL = 16


class BinPattern(NamedTuple):
    """A packing pattern: the item ``lengths`` in a bin and the number of ``bins`` that use it."""

    lengths: tuple[int, ...]
    bins: int


def bins_used(patterns: list[BinPattern]) -> int:
    """Return the total number of bins in a solution."""
    return sum(pattern.bins for pattern in patterns)


def best_fit(counts: np.ndarray) -> list[BinPattern]:
    """Pack by best-fit decreasing: place each item, longest first, in the fullest bin it fits."""
    capacity = len(counts) - 1
    open_bins: list[tuple[int, BinPattern]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(open_bins, (length,))
            is_new = index == len(open_bins)
            free_space, (lengths, num_bins) = (
                (capacity, ((), remaining)) if is_new else open_bins.pop(index)
            )
            items_per_bin = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // items_per_bin)
            insort(
                open_bins,
                (
                    free_space - items_per_bin * length,
                    BinPattern(lengths + (length,) * items_per_bin, num_filled),
                ),
            )
            if num_filled < num_bins and not is_new:
                insort(
                    open_bins, (free_space, BinPattern(lengths, num_bins - num_filled))
                )
            remaining -= items_per_bin * num_filled
    return [pattern for _, pattern in open_bins]


def lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bin count, accounting for unfillable space beside long items."""
    capacity = len(counts) - 1
    volumes = counts * np.arange(capacity + 1)
    gaps = np.arange((capacity + 1) // 2)
    waste = np.cumsum(gaps * counts[capacity - gaps] - volumes[gaps]).max()
    return int(-(-(volumes.sum() + waste) // capacity))


def _is_dominated(completion: tuple[int, ...], slack: int, counts: np.ndarray) -> bool:
    """Return whether an excluded item can be added, or replace items of no greater total length."""
    excluded_counts = counts - np.bincount(completion, minlength=len(counts))
    single_item_sums = multi_item_sums = 0
    for length in completion:
        multi_item_sums |= (multi_item_sums | single_item_sums) << length
        single_item_sums |= 1 << length
    dominating_lengths = multi_item_sums
    for gain in range(1, slack + 1):
        dominating_lengths |= (multi_item_sums | single_item_sums | 1) << gain
    return bool(
        dominating_lengths
        & int.from_bytes(np.packbits(excluded_counts > 0, bitorder="little"), "little")
    )


def _subset_sums(counts: np.ndarray, max_sum: int) -> list[int]:
    """For each length up to ``max_sum``, return the subset-sum bitset of items up to that length."""
    reachable, sums = [], 1
    for length, count in enumerate(counts[: max_sum + 1].tolist()):
        for _ in range(count and min(count, max_sum // length)):
            sums = (sums | sums << length) & (2 << max_sum) - 1
        reachable.append(sums)
    return reachable


class _BranchAndBoundSearch:
    """Depth-first branch and bound. Each branch completes the bin of the longest remaining item."""

    def __init__(self, counts: np.ndarray, max_steps: int):
        self.incumbent = best_fit(counts)
        self._to_beat = bins_used(self.incumbent)
        self._counts, self._steps_left = counts, max_steps

    def run(self) -> None:
        min_bins = lower_bound(self._counts)
        path: list[BinPattern] = []
        stack = [self._branches(self._counts, 0)]
        while stack and self._to_beat > min_bins and self._steps_left > 0:
            branch = next(stack[-1], None)
            if branch is None:
                stack.pop()
                continue
            pattern, remaining, used_bins = branch
            path[len(stack) - 1 :] = [pattern]
            if not remaining.any() or len(path) % _BEST_FIT_INTERVAL == 0:
                self.incumbent = min(
                    self.incumbent, path + best_fit(remaining), key=bins_used
                )
                self._to_beat = bins_used(self.incumbent)
            if remaining.any():
                stack.append(self._branches(remaining, used_bins))

    def _fillings(
        self, counts: np.ndarray, free_space: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield the completions that fit ``free_space``, by largest total and then fewest items."""
        reachable = _subset_sums(counts, free_space)

        def iter_subsets_with_sum(
            total: int, num_items: int, max_length: int
        ) -> Iterator[tuple[int, ...]]:
            self._steps_left -= 1
            if num_items == 0:
                if total == 0:
                    yield ()
                return
            lengths = np.arange(-(-total // num_items), min(total, max_length) + 1)
            lengths = lengths[counts[lengths] > 0]
            # Try frequent lengths first, reserving rare ones for the bins that need them.
            pair_counts = np.minimum(counts[lengths], counts[total - lengths])
            for length in lengths[
                np.lexsort((-lengths, -counts[lengths], -pair_counts))
            ].tolist():
                for copies in range(
                    min(counts[length], num_items, total // length), 0, -1
                ):
                    remainder = total - copies * length
                    if self._steps_left > 0 and reachable[length - 1] >> remainder & 1:
                        for suffix in iter_subsets_with_sum(
                            remainder, num_items - copies, length - 1
                        ):
                            yield (length,) * copies + suffix

        shortest = max(int(np.argmax(counts > 0)), 1)
        for total in range(free_space, -1, -1):
            if self._steps_left > 0 and reachable[free_space] >> total & 1:
                for num_items in range(total // shortest + 1):
                    yield from iter_subsets_with_sum(total, num_items, free_space)

    def _branches(
        self, counts: np.ndarray, used_bins: int
    ) -> Iterator[tuple[BinPattern, np.ndarray, int]]:
        """Yield undominated patterns that may beat the incumbent, with items left and bins used."""
        capacity = len(counts) - 1
        longest = int(np.flatnonzero(counts)[-1])
        volume = int(counts @ np.arange(capacity + 1))
        other_counts = counts.copy()
        other_counts[longest] -= 1
        for completion in self._fillings(other_counts, capacity - longest):
            slack = capacity - longest - sum(completion)
            if volume + slack > (self._to_beat - 1 - used_bins) * capacity:
                return
            if _is_dominated(completion, slack, other_counts):
                continue
            lengths = (longest, *completion)
            max_repeats = min(
                int(counts[length]) // n for length, n in Counter(lengths).items()
            )
            # Repeating a pattern keeps the tree shallow; trying one bin keeps the search complete.
            for num_bins in sorted({max_repeats, 1}, reverse=True):
                remaining = counts - num_bins * np.bincount(
                    lengths, minlength=capacity + 1
                )
                if used_bins + num_bins + lower_bound(remaining) < self._to_beat:
                    yield BinPattern(lengths, num_bins), remaining, used_bins + num_bins


def complete_bins(counts: np.ndarray, max_steps: int = MAX_STEPS) -> list[BinPattern]:
    """Pack ``counts[length]`` items of each length into bins of capacity ``len(counts) - 1``.

    The result is optimal if the search finishes within ``max_steps`` steps. Otherwise it is the
    best solution found so far, which packs every item and is never worse than :func:`best_fit`.
    """
    search = _BranchAndBoundSearch(np.asarray(counts, np.int64), max_steps)
    search.run()
    return search.incumbent
