"""Document-level text statistics for quality filtering in any space-delimited language."""

from __future__ import annotations

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "capitals",
    "digits",
    "punctuation",
    "exclamations",
    "symbols",
)

# Character classes counted by the last five statistics, in the same order.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+<=>\\^_`{|}~",
)
_CHAR_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHAR_CLASSES], np.float64
)
# Smooth word ratios with this many extra distinct words so one repeat cannot dominate a short text.
_SMOOTHING_WORDS = 10


def text_statistics(text: Column | str) -> Column:
    """Compute the ``STATISTICS`` as an array of finite values. Null text is treated as empty.

    Each value is transformed to be closer to normally distributed: sizes with a log transform, and
    word and byte ratios with an arcsine square root transform.
    """

    @arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        rows = [
            _compute_statistics(text.as_py() or b"")
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(rows, pa.list_(pa.float64()))

    return statistics(text)


def _compute_statistics(text: bytes) -> np.ndarray:
    words = text.split()
    counts = Counter(words)
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    n_lines = text.count(b"\n") + 1
    log_sizes = [
        math.log1p(size)
        for size in (len(words), len(text) / n_words, len(words) / n_lines)
    ]
    n_doubled = sum(map(operator.eq, words, words[1:]))
    numerators = [
        len(counts) + _SMOOTHING_WORDS,
        max(counts.values(), default=1) - 1,
        n_doubled,
    ]
    word_ratios = np.array(numerators) / (len(words) + _SMOOTHING_WORDS)
    byte_ratios = (
        _CHAR_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes
    )
    return np.concatenate(
        [log_sizes, np.arcsin(np.sqrt(np.concatenate([word_ratios, byte_ratios])))]
    )
