"""Bin packing on a histogram of item lengths.

Items of equal length are interchangeable, as are bins with the same contents, so the plan assigns
batches of items to ranges of bins. The plan size depends only on the capacity, and the result is
identical to placing the items one at a time.
"""

import bisect
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Bin assignment for the items of one length with ranks in ``[first_rank, end_rank)``.

    Starting at ``first_bin``, each bin gets ``per_bin`` items, stored contiguously from ``offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    offset: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pack ``counts[length]`` items of each length into bins numbered from 0.

    A bin holds at most two *large* items (over a third of the capacity), so packing them is a
    matching problem. Pairing the longest remaining item with the longest large item that still
    fits gives a maximum matching. The other items are packed with best-fit decreasing: longest
    first, into the smallest gap that fits, or into a new bin.
    """
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    planner = _Planner(counts, capacity)
    lengths = sorted(length for length, count in counts.items() if count)
    planner.match([length for length in lengths if 3 * length > capacity])
    for length in reversed(lengths):
        planner.best_fit(length)
    return planner.placements


class _Planner:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._counts = counts
        self._left = dict(counts)
        self._capacity = capacity
        self._opened = 0
        self._bins_by_gap: dict[int, list[range]] = defaultdict(list)
        self._gaps: list[int] = []

    def match(self, large_lengths: list[int]) -> None:
        """Place all large items, in pairs where they fit. Lengths must be sorted ascending."""
        while large_lengths:
            length = large_lengths[-1]
            free_space = self._capacity - length
            n_candidates = len(large_lengths) - (self._left[length] == 1)
            n_fitting = bisect.bisect_right(large_lengths, free_space, hi=n_candidates)
            members = [length, large_lengths[n_fitting - 1]] if n_fitting else [length]
            bins = self._open(
                min(self._left[item] // members.count(item) for item in members)
            )
            gap = self._capacity
            for member in members:
                gap = self._place(member, bins, gap, per_bin=1)
            self._offer(bins, gap)
            for member in set(members):
                if not self._left[member]:
                    del large_lengths[bisect.bisect_left(large_lengths, member)]

    def best_fit(self, length: int) -> None:
        """Place the remaining items of one length. A bin stays the best fit until no more fit."""
        while remaining := self._left[length]:
            gap_index = bisect.bisect_left(self._gaps, length)
            gap = (
                self._gaps[gap_index] if gap_index < len(self._gaps) else self._capacity
            )
            per_bin = min(gap // length, remaining)
            n_bins = remaining // per_bin
            bins = (
                self._open(n_bins)
                if gap == self._capacity
                else self._take(gap_index, n_bins)
            )
            self._offer(bins, self._place(length, bins, gap, per_bin))

    def _open(self, count: int) -> range:
        self._opened += count
        return range(self._opened - count, self._opened)

    def _take(self, gap_index: int, wanted: int) -> range:
        available_ranges = self._bins_by_gap[self._gaps[gap_index]]
        bins = available_ranges.pop()
        if len(bins) > wanted:
            available_ranges.append(bins[wanted:])
        if not available_ranges:
            del self._gaps[gap_index]
        return bins[:wanted]

    def _offer(self, bins: range, gap: int) -> None:
        if not self._bins_by_gap[gap]:
            bisect.insort(self._gaps, gap)
        self._bins_by_gap[gap].append(bins)

    def _place(self, length: int, bins: range, gap: int, per_bin: int) -> int:
        """Place items into bins that have the same gap, and return the remaining gap."""
        rank = self._counts[length] - self._left[length]
        count = len(bins) * per_bin
        offset = self._capacity - gap
        self.placements.append(
            Placement(length, rank, rank + count, bins.start, per_bin, offset)
        )
        self._left[length] -= count
        return gap - length * per_bin
