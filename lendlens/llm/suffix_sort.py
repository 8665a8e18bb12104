"""Sort and compare the suffixes of one bucket, eight bytes at a time."""

from collections.abc import Iterator
from copy import copy
from typing import Self

import numpy as np

from lendlens.llm.words import expand_ranges

WORD_BYTES = 8

_PREFIX_MASKS = np.array(
    [(1 << 64) - (1 << (64 - 8 * n)) for n in range(WORD_BYTES + 1)], np.uint64
)
_WINDOW_BATCH_SIZE = 1 << 18

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


class TextBuffer:
    """A byte buffer that supports reading a 64-bit word at any byte offset."""

    def __init__(self, *parts: bytes):
        """Concatenate the parts into one zero-padded buffer."""
        self._padded = b"".join([bytes(WORD_BYTES), *parts, bytes(WORD_BYTES)])
        self.content = memoryview(self._padded)[WORD_BYTES:-WORD_BYTES]
        self._words = np.ndarray(
            len(self.content) + 1, "<u8", self._padded, WORD_BYTES, strides=(1,)
        )

    def backwards(self) -> Self:
        """Return a zero-copy reversed view of the buffer."""
        reversed_view = copy(self)
        size = len(self.content)
        reversed_view.content = self.content[::-1]
        reversed_view._words = np.ndarray(
            size + 1, ">u8", self._padded, size, strides=(-1,)
        )
        return reversed_view

    def words(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Read the words at ``starts`` as lexicographic sort keys, zeroing bytes from ``ends`` on."""
        starts = np.minimum(starts, ends)
        return (
            self._words[starts].byteswap()
            & _PREFIX_MASKS[np.minimum(ends - starts, WORD_BYTES)]
        )

    def common_prefixes(
        self, starts: np.ndarray, ends: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return each range pair's longest common prefix (LCP) length, zero-padding the shorter."""
        max_lengths = np.maximum(ends[left] - starts[left], ends[right] - starts[right])
        lcp = max_lengths.copy()
        pairs = np.arange(len(left))
        depth = 0
        while len(pairs):
            active_left = left[pairs]
            active_right = right[pairs]
            diff_bits = self.words(starts[active_left] + depth, ends[active_left])
            diff_bits ^= self.words(starts[active_right] + depth, ends[active_right])
            differs = diff_bits != 0
            unequal_bytes = (
                diff_bits[differs].astype(">u8").view(np.uint8).reshape(-1, WORD_BYTES)
                != 0
            )
            lcp[pairs[differs]] = depth + unequal_bytes.argmax(axis=1)
            depth += WORD_BYTES
            pairs = pairs[~differs & (max_lengths[pairs] > depth)]
        return lcp


def multikey_quicksort(
    text: TextBuffer,
    starts: np.ndarray,
    ends: np.ndarray,
    ranks: np.ndarray | None = None,
) -> np.ndarray:
    """Return the zero-based lexicographic rank of each text range. Ties share the lowest rank.

    Implements the sort of Bentley and Sedgewick (SODA 1997). Each group is partitioned three ways
    around a random pivot's current word, and only the equal partition advances to the next word.
    Each pass is vectorised across all groups. ``ranks`` optionally supplies presorted groups.
    """
    count = len(starts)
    ranks = np.zeros(count, np.int64) if ranks is None else ranks.copy()
    indices = np.random.default_rng(0).permutation(count)
    max_length = (ends - starts).max(initial=0)
    groups, depths = ranks[indices], np.zeros(count, np.int64)
    words = text.words(starts[indices], ends[indices])
    group_pivots = np.empty(count, np.uint64)
    while len(indices):
        group_pivots[groups] = words
        pivots = group_pivots[groups]
        less, equal = words < pivots, words == pivots
        n_less = np.bincount(groups[less], minlength=count)[groups]
        n_equal = np.bincount(groups[equal], minlength=count)[groups]
        groups += np.where(less, 0, np.where(equal, n_less, n_less + n_equal))
        ranks[indices] = groups

        depths += WORD_BYTES * equal
        equal_indices = indices[equal]
        words[equal] = text.words(
            starts[equal_indices] + depths[equal], ends[equal_indices]
        )
        unsorted = np.flatnonzero(
            (np.bincount(groups)[groups] > 1) & (depths < max_length)
        )
        indices, groups, depths, words = (
            state[unsorted] for state in (indices, groups, depths, words)
        )
    return ranks


class SortedRuns:
    """Text runs sorted by the suffix at their anchor, with match lengths between adjacent runs.

    A *window* is a substring of ``width`` bytes. Every window of a run contains the ``key_length``
    bytes at its anchor, and equal windows have the same anchor offset. Only runs with the same key,
    called a *family*, can therefore share a window.

    Each span consists of a run index and start and end byte offsets relative to the run's anchor.
    """

    def __init__(
        self,
        text: TextBuffer,
        lengths: np.ndarray,
        anchor_offsets: np.ndarray,
        width: int,
        key_length: int,
    ):
        """Sort the runs concatenated in ``text``. Anchor offsets are relative to each run's start."""
        self._text, self._width = text, width
        ends = np.cumsum(lengths)
        anchors = ends - lengths + anchor_offsets
        self._order = np.argsort(
            multikey_quicksort(self._text, anchors, ends), kind="stable"
        )
        anchors = anchors[self._order]
        anchor_offsets = anchor_offsets[self._order]
        ends = ends[self._order]
        self._anchors = anchors
        self._leads = anchor_offsets
        self._tails = ends - anchors

        # Entry i compares run i with run i - 1; the first entry and the trailing sentinel are 0.
        right = np.arange(1, len(anchors))
        padded_lcp, self._after, self._before = np.zeros(
            (3, len(anchors) + 1), np.int64
        )
        padded_lcp[right] = self._text.common_prefixes(anchors, ends, right - 1, right)
        self._reach = np.minimum(
            np.maximum(padded_lcp[:-1], padded_lcp[1:]), self._tails
        )
        self._families = np.cumsum(padded_lcp[:-1] < key_length) - 1

        same_key = np.flatnonzero(padded_lcp >= key_length)
        rev_anchors = len(text.content) - anchors
        rev_lcp = text.backwards().common_prefixes(
            rev_anchors, rev_anchors + anchor_offsets, same_key - 1, same_key
        )
        self._before[same_key] = np.minimum.reduce(
            [rev_lcp, anchor_offsets[same_key - 1], anchor_offsets[same_key]]
        )
        self._after[same_key] = np.minimum.reduce(
            [padded_lcp[same_key], self._tails[same_key - 1], self._tails[same_key]]
        )

    def neighbour_matches(self) -> Iterator[Spans]:
        """Yield matches of at least ``width`` bytes between runs that are adjacent in sort order."""
        right = np.flatnonzero(self._before + self._after >= self._width)
        for runs in (right - 1, right):
            yield self._order[runs], -self._before[right], self._after[right]

    def distinct(self) -> np.ndarray:
        """Return the indices of runs not contained in their predecessor; they cover every window."""
        is_contained = (self._before[:-1] == self._leads) & (
            self._after[:-1] == self._tails
        )
        return self._order[~is_contained]

    def distant_matches(self, wanted: np.ndarray) -> Iterator[Spans]:
        """Yield the remaining duplicate windows of ``wanted``, a mask that selects whole families.

        Two runs that share a window can be separated in sort order by a third that differs before
        the anchor. To find these matches, candidate windows are sorted as individual suffixes.
        """
        in_large_family = np.bincount(self._families)[self._families] > 2
        min_distances = self._width - self._reach
        is_candidate = (
            wanted[self._order] & in_large_family & (min_distances <= self._leads)
        )
        is_resolved = np.zeros_like(is_candidate)
        for side in (slice(None, -1), slice(1, None)):
            is_resolved |= (self._before[side] == self._leads) & (
                self._after[side] == self._reach
            )
        in_unresolved_family = np.isin(
            self._families, self._families[is_candidate & ~is_resolved]
        )
        runs = np.flatnonzero(is_candidate & in_unresolved_family)

        # Windows that start at different distances from the anchor are independent of each other.
        step = max(1, _WINDOW_BATCH_SIZE // max(len(runs), 1))
        for batch_start in range(0, self._width, step):
            start_distances = np.maximum(min_distances[runs], batch_start)
            counts = (
                np.minimum(self._leads[runs] + 1, batch_start + step) - start_distances
            )
            range_ids, distances = expand_ranges(start_distances, np.maximum(counts, 0))
            yield self._equal_windows(runs[range_ids], distances)

    def _is_shared(self, runs: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Check if each run and its predecessor share the window ``distances`` before the anchor."""
        return (distances <= self._before[runs]) & (
            self._width - distances <= self._after[runs]
        )

    def _equal_windows(self, runs: np.ndarray, distances: np.ndarray) -> Spans:
        is_new = ~self._is_shared(runs, distances)
        runs, distances = runs[is_new], distances[is_new]
        _, groups, sizes = np.unique(
            self._families[runs] * self._width + distances,
            return_inverse=True,
            return_counts=True,
        )
        starts = self._anchors[runs] - distances
        initial_ranks = (np.cumsum(sizes) - sizes)[groups]
        ranks = multikey_quicksort(
            self._text, starts, starts + self._width, initial_ranks
        )
        is_duplicate = np.bincount(ranks)[ranks] > 1
        runs = runs[is_duplicate]
        distances = distances[is_duplicate]

        # Merge consecutive windows of a run into one span.
        positions = runs * (self._width + 1) + distances
        first_idx = np.flatnonzero(np.diff(positions, prepend=-2) != 1)
        last_idx = np.flatnonzero(np.diff(positions, append=-2) != 1)
        return (
            self._order[runs[first_idx]],
            -distances[last_idx],
            self._width - distances[first_idx],
        )
