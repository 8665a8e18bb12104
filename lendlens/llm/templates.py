"""Normalise texts into templates by replacing numbers, units and names with typed placeholders."""

from collections.abc import Iterator
from enum import IntEnum
from functools import cache

import numpy as np
import pandas as pd

from lendlens.llm.words import CharClass, RangeHasher, Words

# English number words.
_NUMBERS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
    fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
    ninety hundred thousand million billion dozen"""

# Units of length, mass, volume, time, speed and money.
_UNITS = """mm cm km meter meters metre metres centimeters centimetres kilometer kilometers
    kilometre kilometres inch inches foot feet ft yard yards mile miles
    mg kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons tonnes
    ml liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph cent cents dollar dollars euro euros yen yuan rupees pesos usd eur gbp"""

# English words that are capitalised at the start of a sentence but are not names.
_SENTENCE_STARTERS = """a after all an and as at because before but by calculate compute each every find for
    from given he her his how i if in it its let of on she so solve suppose that the their then
    there these they this to we what when where which while who why with you"""

# Pronouns are normalised because they change with the names they refer to.
_PRONOUNS = "he she him her his hers himself herself"


class SlotType(IntEnum):
    """The type of a template token: a literal or a kind of placeholder."""

    LITERAL = 0
    NUMBER = 1
    UNIT = 2
    NAME = 3


@cache
def _hash_vocabulary(vocabulary: str) -> pd.Index:
    return pd.Index(np.unique(Words([vocabulary.encode()]).hashes))


def _is_in_vocabulary(hashes: np.ndarray, vocabulary: str) -> np.ndarray:
    return _hash_vocabulary(vocabulary).get_indexer(hashes) >= 0


class Template:
    """A batch of texts tokenised into literals and placeholders.

    Adjacent words of the same placeholder type separated by a single character, as in "1,500" or
    "Ann Lee", are merged into one token.

    Attributes:
        slots: the `SlotType` of each token.
        first_words: the index of each token's first word, followed by the total word count.
        bounds: the index of each text's first token, followed by the total token count.
    """

    def __init__(self, words: Words, hashes: np.ndarray, slots: np.ndarray):
        has_gap = words.starts[1:] - words.ends[:-1] > 1
        is_token_start = np.ones(len(slots) + 1, bool)
        is_token_start[1:-1] = (
            has_gap | (slots[1:] != slots[:-1]) | (slots[1:] == SlotType.LITERAL.value)
        )
        is_token_start[words.bounds] = True
        self.first_words = np.flatnonzero(is_token_start)
        self.bounds = np.searchsorted(self.first_words, words.bounds)
        self.slots = slots[self.first_words[:-1]]
        self._hashes = hashes
        is_slot = self.slots != SlotType.LITERAL.value
        self._slots_before = np.append(0, np.cumsum(is_slot))
        self.hash_range = RangeHasher(
            np.where(is_slot, self.slots, hashes[self.first_words[:-1]])
        )

    def count_slots(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the placeholders in each token range."""
        return self._slots_before[ends] - self._slots_before[starts]

    def values(self, tokens: np.ndarray) -> np.ndarray:
        """Return a hash of the underlying words of each given token."""
        return RangeHasher(self._hashes)(
            self.first_words[tokens], self.first_words[tokens + 1]
        )


def build_templates(words: Words) -> Iterator[Template]:
    """Yield three templates: verbatim, with numbers and units masked, and with names also masked.

    Names are detected by capitalisation, so only the first two templates are case-insensitive.
    """
    slots = np.zeros(len(words.hashes), np.uint8)
    yield Template(words, words.hashes, slots)

    initial_classes = words.kinds[words.starts]
    slots[_is_in_vocabulary(words.hashes, _UNITS)] = SlotType.UNIT
    slots[
        _is_in_vocabulary(words.hashes, _NUMBERS)
        | (initial_classes == CharClass.DIGIT.value)
    ] = SlotType.NUMBER
    yield Template(words, words.hashes, slots)

    capitalised = np.flatnonzero(
        (initial_classes == CharClass.CAPITAL.value) & (slots == SlotType.LITERAL.value)
    )
    slots[
        capitalised[~_is_in_vocabulary(words.hashes[capitalised], _SENTENCE_STARTERS)]
    ] = SlotType.NAME
    normalised = np.where(
        _is_in_vocabulary(words.hashes, _PRONOUNS),
        _hash_vocabulary(_PRONOUNS)[0],
        words.hashes,
    )
    yield Template(words, normalised, slots)
