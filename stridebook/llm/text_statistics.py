"""Language-agnostic, document-level text statistics, transformed to be approximately Gaussian.

Counts and lengths are log-transformed. Proportions are square-root-transformed to stabilize their variance.
"""

import math
import operator
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from stridebook.llm.batches import iter_values

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "lone_symbol_share",
    "repeated_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "top_word_share",
    "repeated_line_share",
)

# Punctuation used in ordinary prose. All other punctuation characters are classified as symbols.
PROSE_PUNCTUATION = ".,;:?'\"()-’“”«»、。，"
_LETTER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _SPACE = range(6)


def text_statistics(text: Column) -> Column:
    """Compute `STATISTICS` for a binary `text` column as an array of finite values, all zero for empty text."""
    class_table = build_character_class_table()

    @arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_statistics(text, class_table) for text in iter_values(texts)],
            pa.list_(pa.float64()),
        )

    return statistics_udf(text)


def build_character_class_table() -> np.ndarray:
    """Build a character class lookup table for the Basic Multilingual Plane.

    The last entry, a symbol, is also used for all higher code points.
    """

    def classify_character(character: str) -> int:
        if character.isspace():
            return _SPACE
        if character in PROSE_PUNCTUATION:
            return _PUNCTUATION
        if character.isupper():
            return _UPPER
        return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(
            unicodedata.category(character)[0], _SYMBOL
        )

    return np.array(
        [classify_character(chr(code_point)) for code_point in range(0x10000)], np.uint8
    )


def compute_statistics(text: bytes, class_table: np.ndarray) -> list[float]:
    """Compute `STATISTICS` for one text, using the lookup table from `build_character_class_table`."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    code_points = np.frombuffer(
        f" {text.decode(errors='replace')} ".encode("utf-32-le"), np.uint32
    )
    char_classes = class_table.take(code_points, mode="clip")
    class_counts = np.bincount(char_classes, minlength=_SPACE + 1).tolist()
    non_space_count = max(1, len(char_classes) - class_counts[_SPACE])
    lone_symbol_count = np.count_nonzero(
        (char_classes[:-2] == _SPACE)
        & (char_classes[1:-1] == _SYMBOL)
        & (char_classes[2:] == _SPACE)
    )
    word_counts = Counter(words)

    ratios = [
        *[
            class_counts[char_class] / non_space_count
            for char_class in (_UPPER, _DIGIT, _PUNCTUATION, _SYMBOL)
        ],
        lone_symbol_count / len(words),
        1 - len(word_counts) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        (max(0, len(words) - 2) - len(set(zip(words, words[1:], words[2:]))))
        / len(words),
        (max(word_counts.values()) - 1) / len(words),
        1 - len(set(lines)) / len(lines),
    ]
    return [
        *map(
            math.log1p,
            (len(words), non_space_count / len(words), len(words) / len(lines)),
        ),
        *map(math.sqrt, ratios),
    ]
