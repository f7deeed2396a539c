"""Text profiling statistics: character classes, common words and repetition."""

from __future__ import annotations

import unicodedata
from enum import IntEnum
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfit.llm import batches

SYMBOLS = "#*$%&|<>"
# Leading and trailing punctuation to strip from words.
_EDGE_PUNCTUATION = ".,;:!?\"'()[]«»“”‘’¿¡"


class CharClass(IntEnum):
    """Character classes used in text profiles."""

    VOWEL = 0
    OTHER_LETTER = 1
    CAPITAL = 2
    DIGIT = 3
    SPACE = 4
    LINE_BREAK = 5
    STOP = 6
    OTHER_PUNCTUATION = 7
    SYMBOL = 8
    OTHER = 9


def classify_char(character: str) -> CharClass:
    for members, char_class in (
        ("aeiou", CharClass.VOWEL),
        (" \t\x0b\x0c\r", CharClass.SPACE),
        ("\n", CharClass.LINE_BREAK),
        (".,。，、", CharClass.STOP),
        (SYMBOLS, CharClass.SYMBOL),
    ):
        if character in members:
            return char_class
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return CharClass.CAPITAL
    if category[0] in "LM":
        return CharClass.OTHER_LETTER
    return {"N": CharClass.DIGIT, "P": CharClass.OTHER_PUNCTUATION}.get(
        category[0], CharClass.OTHER
    )


_LATIN1_CHAR_CLASSES = np.array(
    [classify_char(chr(code_point)) for code_point in range(256)], np.uint8
)


def count_char_classes(texts: pa.Array) -> np.ndarray:
    """Count the code points in each character class, returning one row per text."""
    code_points, offsets = batches.code_points(texts)
    classes = _LATIN1_CHAR_CLASSES.take(code_points, mode="clip")
    non_latin1 = np.flatnonzero(code_points >= len(_LATIN1_CHAR_CLASSES))
    distinct, inverse = np.unique(code_points[non_latin1], return_inverse=True)
    classes[non_latin1] = np.array(
        [classify_char(chr(code_point)) for code_point in distinct], np.uint8
    )[inverse]
    counts = [
        np.bincount(classes[start:end], minlength=len(CharClass))
        for start, end in pairwise(offsets)
    ]
    return np.array(counts).reshape(-1, len(CharClass))


def normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip their leading and trailing punctuation."""
    return pc.utf8_lower(pc.utf8_trim(words, _EDGE_PUNCTUATION))


def repeated_lines(text: bytes) -> int:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def count_repeated_words(words: batches.EncodedWords) -> np.ndarray:
    """Count, per text, the words covered by a trigram that occurs more than once in that text."""
    codes = words.codes.astype(np.int64)
    vocab_size = len(words.distinct)
    bigrams = codes[:-2] * vocab_size + codes[1:-1]
    if vocab_size**3 >= 1 << 63:
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * vocab_size + codes[2:]
    counts = np.zeros(len(words.offsets) - 1, np.int64)
    for row, (start, end) in enumerate(pairwise(words.offsets.tolist())):
        text_trigrams = trigrams[start : max(start, end - 2)]
        sorted_trigrams = np.sort(text_trigrams)
        duplicates = sorted_trigrams[1:][sorted_trigrams[1:] == sorted_trigrams[:-1]]
        if len(duplicates):
            is_repeated = (
                duplicates.take(np.searchsorted(duplicates, text_trigrams), mode="clip")
                == text_trigrams
            )
            counts[row] = 3 + np.minimum(np.diff(np.flatnonzero(is_repeated)), 3).sum()
    return counts


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each row's Jensen-Shannon distance (0 to 1) from the ``reference`` distribution."""
    proportions = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    divergence = (
        entropy((proportions + reference) / 2)
        - (entropy(proportions) + entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))
