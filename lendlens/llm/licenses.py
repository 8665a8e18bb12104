"""Detect licence notices anywhere in a document, including slightly reworded ones.

Texts are split into overlapping windows of word shingles. Each window's MinHash bands are looked up
in an LSH index of the notices' windows, and candidate notices are verified against the exact words.
"""

import math
from collections import OrderedDict, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lendlens.llm.license_notices import NOTICES
from lendlens.llm.rows import annotate
from lendlens.llm.words import RangeHasher, Words, expand_ranges, sliding_windows

# Limits the size of the broadcast index, which takes up to about 500 bytes per word.
MAX_NOTICE_WORDS = 200_000

# Maps each window width, in shingles, to the stride used when scanning a document.
_STRIDES = {1: 1, 2: 1, 4: 2, 8: 4, 16: 8}
_BAND_ROWS = 2

# Maximum span of the matched shingles, as a multiple of the notice length.
_MAX_SPAN_RATIO = 1.5

_SCHEMA = (
    "licenses array<string>, "
    "license_matches array<struct<license: string, containment: double, start: int, end: int>>"
)


class LicenseMatch(NamedTuple):
    """A matched notice, with the fraction of its shingles found and their character span."""

    license: str
    containment: float
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_containment: float = 0.8,
    shingle_words: int = 3,
    recall: float = 0.999,
) -> DataFrame:
    """Add each text's sorted ``licenses``, and its ``license_matches`` in text order.

    A notice matches when a span of at most 1.5 times its length contains ``min_containment`` of its
    distinct shingles. Case, punctuation and whitespace are ignored. The bands are sized so that a
    copy with that many shingles intact and in position is retrieved with probability at least
    ``recall``. An exact copy is always retrieved.

    Only the best match for each notice is reported per text. Overlaps are resolved by highest
    containment, then longest span, then name. Null or empty texts get empty lists. All rows are
    returned, and no shuffle is needed.
    """
    index = NoticeIndex(notices, min_containment, shingle_words, recall)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    return annotate(docs, partial(_scan_texts, index=broadcast_index), _SCHEMA)


def _scan_texts(texts: list[bytes], index: Broadcast) -> list[tuple]:
    matches_by_text = index.value.search(Words(texts))
    return [
        (sorted({match.license for match in matches}), matches)
        for matches in matches_by_text
    ]


def bands_needed(similarity: float, recall: float) -> int:
    """Return the minimum number of LSH bands that reaches ``recall`` at a Jaccard similarity."""
    if similarity >= 1:
        return 1
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**_BAND_ROWS))


def window_width(n_shingles: int) -> int:
    """Return the largest width that guarantees a full window inside a notice at any offset."""
    return max(
        width for width, stride in _STRIDES.items() if width + stride - 1 <= n_shingles
    )


def similarity_lower_bound(n_shingles: int, min_containment: float) -> float:
    """Return a lower bound on the best window similarity between a notice and a modified copy.

    Among the copy's disjoint windows, at least one loses no more than the mean number of shingles.
    """
    width = window_width(n_shingles)
    n_disjoint = (n_shingles - _STRIDES[width] + 1) // width
    max_missing = min(
        (n_shingles - _min_required_shingles(n_shingles, min_containment))
        // n_disjoint,
        width - 1,
    )
    return (width - max_missing) / (width + max_missing)


def _min_required_shingles(n_shingles: int, min_containment: float) -> int:
    return math.ceil(round(n_shingles * min_containment, 9))


class NoticeIndex:
    """MinHash LSH index over all notice windows, with exact shingles for verification."""

    def __init__(
        self,
        notices: Sequence[tuple[str, str]],
        min_containment: float,
        shingle_words: int,
        recall: float,
    ):
        if not (0.65 <= min_containment <= 1 and 0 < recall < 1):
            raise ValueError(
                "the containment must be from 0.65 to 1, the recall between 0 and 1"
            )
        words = Words([text.encode() for _, text in notices])
        self._sizes = np.diff(words.bounds) - shingle_words + 1
        if len(words.hashes) > MAX_NOTICE_WORDS:
            raise ValueError(
                f"scan for at most {MAX_NOTICE_WORDS} words of notices at a time"
            )
        if shingle_words < 1 or (self._sizes < 1).any():
            raise ValueError(f"every notice needs a shingle of {shingle_words} words")
        self._names = [name for name, _ in notices]
        self._min_containment = min_containment
        self._shingle_words = shingle_words

        shingles = self._shingle_hashes(words)
        self._shingles = [
            {
                self._spelled(words, pos): shingles[pos]
                for pos in range(start, start + size)
            }
            for start, size in zip(words.bounds[:-1], self._sizes, strict=True)
        ]
        self._bands: dict[int, int] = defaultdict(int)
        widths = np.array([window_width(size) for size in self._sizes], int)
        for width, size in zip(widths.tolist(), self._sizes.tolist(), strict=True):
            n_bands = bands_needed(
                similarity_lower_bound(size, min_containment), recall
            )
            self._bands[width] = max(self._bands[width], n_bands)
        shape = (max(self._bands.values(), default=0), _BAND_ROWS, 2)
        self._permutations = np.random.default_rng(0).integers(
            1 << 32, size=shape, dtype=np.uint32
        )

        notice_ids, starts = {}, {}
        for width in self._bands:
            counts = np.where(widths == width, self._sizes - width + 1, 0)
            notice_ids[width], starts[width] = expand_ranges(words.bounds[:-1], counts)
        self._tables = {
            (band, width): np.unique(
                [keys, notice_ids[width].astype(np.uint32)], axis=1
            )
            for band, width, keys in self._band_keys(shingles, starts)
        }

    def search(self, words: Words) -> list[list[LicenseMatch]]:
        """Return the non-overlapping matches for each text."""
        shingles = self._shingle_hashes(words)
        matches_by_text = [[] for _ in words.bounds[1:]]
        for text_id, notice_id in self._candidates(words, shingles):
            if match := self._verify(words, shingles, text_id, notice_id):
                matches_by_text[text_id].append(match)
        return [_drop_overlapping_matches(matches) for matches in matches_by_text]

    def _shingle_hashes(self, words: Words) -> np.ndarray:
        starts = np.arange(len(words.hashes) - self._shingle_words + 1)
        return RangeHasher(words.hashes)(starts, starts + self._shingle_words).astype(
            np.uint32
        )

    def _spelled(self, words: Words, start: int) -> tuple[str, ...]:
        return tuple(map(words.spelling, range(start, start + self._shingle_words)))

    def _band_keys(
        self, shingles: np.ndarray, starts: dict[int, np.ndarray]
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield ``(band, width, keys)`` for the windows starting at the given shingle positions."""
        for band, permutations in enumerate(self._permutations):
            multipliers, offsets = permutations.T[:, :, None]
            minhashes = shingles * (multipliers | 1) + offsets
            current_width = 1
            for width in sorted(
                width for width, n_bands in self._bands.items() if band < n_bands
            ):
                while current_width < width:
                    minhashes = np.minimum(
                        minhashes[:, :-current_width], minhashes[:, current_width:]
                    )
                    current_width *= 2
                yield band, width, (minhashes * (offsets | 1)).sum(0, np.uint32)[
                    starts[width]
                ]

    def _candidates(self, words: Words, shingles: np.ndarray) -> set[tuple[int, int]]:
        text_ids, starts = {}, {}
        for width in self._bands:
            span = width + self._shingle_words - 1
            text_ids[width], starts[width] = sliding_windows(
                words.bounds, span, _STRIDES[width]
            )
        candidates = set()
        for band, width, keys in self._band_keys(shingles, starts):
            index_keys, notice_ids = self._tables[band, width]
            prefix_bitmap = np.zeros(1 << 16, bool)
            prefix_bitmap[index_keys >> 16] = True
            prefix_hits = np.flatnonzero(prefix_bitmap.take(keys >> 16))
            bucket_starts = np.searchsorted(index_keys, keys[prefix_hits], "left")
            bucket_sizes = (
                np.searchsorted(index_keys, keys[prefix_hits], "right") - bucket_starts
            )
            probes, entries = expand_ranges(bucket_starts, bucket_sizes)
            hit_text_ids = text_ids[width][prefix_hits[probes]]
            candidates.update(
                zip(hit_text_ids.tolist(), notice_ids[entries].tolist(), strict=True)
            )
        return candidates

    def _verify(
        self, words: Words, shingles: np.ndarray, text_id: int, notice_id: int
    ) -> LicenseMatch | None:
        """Return the first span with the highest containment, or None if below the threshold."""
        notice_shingles = self._shingles[notice_id]
        scan_start = words.bounds[text_id]
        scan_end = words.bounds[text_id + 1] - self._shingle_words + 1
        positions = scan_start + np.flatnonzero(
            np.isin(shingles[scan_start:scan_end], list(notice_shingles.values()))
        )
        max_span = _MAX_SPAN_RATIO * self._sizes[notice_id]
        last_seen = OrderedDict()
        best_count = 0
        first_word = 0
        last_word = 0
        for pos in positions:
            if (shingle := self._spelled(words, pos)) not in notice_shingles:
                continue
            last_seen[shingle] = pos
            last_seen.move_to_end(shingle)
            while pos - (oldest_pos := next(iter(last_seen.values()))) >= max_span:
                last_seen.popitem(last=False)
            if len(last_seen) > best_count:
                best_count = len(last_seen)
                first_word = oldest_pos
                last_word = pos
            if best_count == len(notice_shingles):
                break
        if best_count < _min_required_shingles(
            len(notice_shingles), self._min_containment
        ):
            return None
        text_start = words.text_starts[text_id]
        start = words.starts[first_word]
        end = words.ends[last_word + self._shingle_words - 1]
        containment = best_count / len(notice_shingles)
        return LicenseMatch(
            self._names[notice_id],
            containment,
            int(start - text_start),
            int(end - text_start),
        )


def _drop_overlapping_matches(matches: list[LicenseMatch]) -> list[LicenseMatch]:
    selected = []
    for match in sorted(matches, key=lambda m: (-m.containment, m.start - m.end, m)):
        if all(
            match.end <= other.start or other.end <= match.start for other in selected
        ):
            selected.append(match)
    return sorted(selected, key=lambda match: match.start)
