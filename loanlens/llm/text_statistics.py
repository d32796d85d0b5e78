"""Counts that describe a text, computed over the whole text.

Words are the runs of characters between ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return). A NULL text counts as empty.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
UPPER_CASE = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"!?;:{}[]()=/\\_~^@+"
WINDOW = 5

FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct_words", "n_upper", "n_marks", "n_full_stops")

# Ratios by which documents of any length compare: a count over another count.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "upper_share": ("n_upper", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
    "full_stop_share": ("n_full_stops", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def count_repeated_words(words: list[bytes]) -> int:
    """Words lying in a five-word window that occurs at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + WINDOW - max(start, end)
            end = start + WINDOW
    return covered


def describe(text: str | None) -> tuple[int, ...]:
    """The counts of one text, in the order of ``FIELDS``."""
    if not text:
        return (0,) * len(FIELDS)
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = len(data) - len(data.translate(None, WHITE_SPACE))

    def occurrences(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    return (len(words), len(text) - spaces, occurrences(SYMBOLS),
            len(lines) - len(set(lines)), count_repeated_words(words), len(lines),
            len(set(words)), occurrences(UPPER_CASE), occurrences(MARKS), occurrences(b"."))


def count_texts(texts: pa.Array) -> np.ndarray:
    """A row of the counts in ``FIELDS`` for every text; all zero for a NULL or empty one."""
    counts = np.array([describe(text.as_py()) for text in texts], dtype=np.int64)
    return counts.reshape(len(texts), len(FIELDS))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in FIELDS]))
def text_statistics(texts: pa.Array) -> pa.Array:
    """A struct of the counts in ``FIELDS``; all zero for a NULL or empty text."""
    return pa.StructArray.from_arrays([pa.array(column) for column in count_texts(texts).T], list(FIELDS))


def ratio(name: str, statistics: Column) -> Column:
    """One of ``RATIOS`` as a double; 0 where the text has nothing to divide by."""
    above, below = (statistics[field].cast("double") for field in RATIOS[name])
    return above / F.greatest(below, F.lit(1.0))
