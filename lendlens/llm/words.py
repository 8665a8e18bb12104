"""Vectorized word segmentation and hashing for batches of texts."""

import sys
import unicodedata
from collections.abc import Sequence
from enum import IntEnum
from functools import cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)
_CACHED_POWERS = 1 << 19
_PUNCTUATION = ".,;:?'\"()-"


class CharClass(IntEnum):
    """Character classes. `DIGIT` and above are word characters."""

    SPACE = 0
    PUNCTUATION = 1
    SYMBOL = 2
    DIGIT = 3
    LETTER = 4
    CAPITAL = 5


def _classify_character(character: str) -> CharClass:
    if character.isspace():
        return CharClass.SPACE
    if character.isupper():
        return CharClass.CAPITAL
    category = unicodedata.category(character)[0]
    if category in "LM":
        return CharClass.LETTER
    if category == "N":
        return CharClass.DIGIT
    is_punctuation = character in _PUNCTUATION or (
        category == "P" and not character.isascii()
    )
    return CharClass.PUNCTUATION if is_punctuation else CharClass.SYMBOL


@cache
def _character_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Build character class and lowercase lookup tables for the first ``size`` code points."""
    characters = list(map(chr, range(min(size, sys.maxunicode + 1))))
    classes = np.array(
        [_classify_character(character) for character in characters], np.uint8
    )
    return classes, np.array(
        [ord(character.lower()[0]) for character in characters], np.uint32
    )


def _powers(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64)) for base in (_BASE, _INVERSE_BASE)
    )


_cached_powers = cache(_powers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer that distributes 64-bit values evenly across all bits."""
    values = (values ^ (values >> 32)) * np.uint64(_BASE)
    return values ^ (values >> 29)


class RangeHasher:
    """Polynomial rolling hash of any range of a sequence, computed in constant time."""

    def __init__(self, values: np.ndarray):
        count = len(values)
        base_powers, self._falling = (
            _cached_powers(_CACHED_POWERS)
            if count < _CACHED_POWERS
            else _powers(count + 1)
        )
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum(values * base_powers[:count], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return 64-bit hashes of half-open ranges. Hashes depend on content, not position."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._falling[starts])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray, step: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Expand arithmetic ranges into flat arrays of each element's range index and value."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    offsets = starts - (np.cumsum(counts) - counts) * step
    return range_indices, offsets[range_indices] + np.arange(len(range_indices)) * step


def sliding_windows(
    bounds: np.ndarray, width: int, stride: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start offset of each window that fits between adjacent bounds."""
    return expand_ranges(
        bounds[:-1], np.maximum((np.diff(bounds) - width) // stride + 1, 0), stride
    )


class Words:
    """Case-insensitive words (runs of letters and digits) in a concatenated batch of texts.

    Attributes:
        kinds: the `CharClass` of every character; each text is followed by one space.
        text_starts: the character offset of each text, followed by the total character count.
        starts, ends: the half-open character range of each word.
        bounds: the index of each text's first word, followed by the total word count.
        hashes: a 64-bit hash of each word.
    """

    def __init__(self, texts: Sequence[bytes]):
        decoded = [text.decode(errors="replace") + " " for text in texts]
        code_points = np.frombuffer(
            "".join(decoded).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        classes, lowercase = _character_tables(
            1 << int(code_points.max(initial=255)).bit_length()
        )
        self.kinds = classes[code_points]
        self._lower = lowercase[code_points]
        self.text_starts = np.cumsum([0, *map(len, decoded)])
        word_boundaries = np.flatnonzero(
            np.diff(self.kinds >= CharClass.DIGIT.value, prepend=False)
        )
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self._hasher = RangeHasher(self._lower)
        self.hashes = self._hasher(self.starts, self.ends)

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hash each word's prefix of up to ``length`` characters."""
        return self._hasher(self.starts, np.minimum(self.ends, self.starts + length))

    def spelling(self, index: int) -> str:
        """Return the word at ``index`` in lowercase."""
        return (
            self._lower[self.starts[index] : self.ends[index]]
            .tobytes()
            .decode("utf-32-le")
        )
