"""Language-agnostic features that distinguish prose from boilerplate, lists and spam."""

from collections.abc import Sequence

import numpy as np

from lendlens.llm.words import CharClass, Words

# Each feature is a fraction of the text's non-whitespace characters or of its words.
FEATURES = (
    "symbols",
    "capitals",
    "digits",
    "punctuation",
    "stuttered_words",
    "repeated_pairs",
    "short_words",
    "long_words",
    "wordless",
)

_SHORT_WORD, _LONG_WORD = 3, 20


def extract_text_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return one row of `FEATURES`, each in [0, 1], per UTF-8 text."""
    words, n_texts = Words(texts), len(texts)
    bin_offsets = np.repeat(
        np.arange(n_texts) * len(CharClass), np.diff(words.text_starts)
    )
    class_counts = np.bincount(
        bin_offsets + words.kinds, minlength=n_texts * len(CharClass)
    )
    class_counts = class_counts.reshape(n_texts, len(CharClass))
    n_visible = np.maximum(
        class_counts.sum(axis=1) - class_counts[:, CharClass.SPACE], 1
    )

    n_words = np.diff(words.bounds)
    text_ids = np.repeat(np.arange(n_texts), n_words)
    lengths = words.ends - words.starts
    bigram_starts = np.flatnonzero(text_ids[1:] == text_ids[:-1])
    first = words.hashes[bigram_starts]
    second = words.hashes[bigram_starts + 1]
    # Pack the text ID into the high bits so a single sort groups each text's duplicate bigrams.
    bigrams = np.sort(
        text_ids[bigram_starts] << 44 | ((first + 3 * second) >> 20).view(np.int64)
    )

    def get_word_fraction(matched_text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(matched_text_ids, minlength=n_texts) / np.maximum(n_words, 1)

    columns = {
        "symbols": class_counts[:, CharClass.SYMBOL] / n_visible,
        "capitals": class_counts[:, CharClass.CAPITAL] / n_visible,
        "digits": class_counts[:, CharClass.DIGIT] / n_visible,
        "punctuation": class_counts[:, CharClass.PUNCTUATION] / n_visible,
        "stuttered_words": get_word_fraction(text_ids[bigram_starts[first == second]]),
        "repeated_pairs": get_word_fraction(
            bigrams[1:][bigrams[1:] == bigrams[:-1]] >> 44
        ),
        "short_words": get_word_fraction(text_ids[lengths <= _SHORT_WORD]),
        "long_words": get_word_fraction(text_ids[lengths >= _LONG_WORD]),
        "wordless": n_words == 0,
    }
    return np.stack([columns[name] for name in FEATURES], axis=1)
