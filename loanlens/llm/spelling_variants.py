"""Groups words that differ by one letter, to trace misspellings to their usual form.

Two words that are one edit apart have nearly the same letters: their letter
counts have a squared distance of at most 2, and their lengths differ by at most
one. So words are compared as rows of letter counts: the product of two blocks
of rows gives all squared distances between them at once, and only the pairs
within 2 are looked at letter by letter.

A block holds words of one length with equal counts in six groups of letters.
An edit takes one letter away or swaps it for another, so blocks meet where
they become equal by taking one letter of some group away. That leaves out most
pairs of the same length without losing any that are one edit apart.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.storage import stored

RUN = "[A-Za-zÀ-ÿ]+"  # all of these letters fit in one byte
LEAST_LETTERS, LEAST_TIMES = 5, 3
GROUPS = 6
# One odd number per letter group; a block's key is the sum over its letters, so taking one away is a subtraction.
KEYS = np.random.default_rng(7).integers(0, 2 ** 63, GROUPS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
WHOLE = -1  # stands for a word that meets longer ones without losing a letter
MEETING_WORDS = 50_000
TILE = 1024
MEETINGS = "key long, gone int, word string, n long"
FOUND = "word string, n_near long, n long, near string"
NOTHING = pa.table({"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()),
                    "n": pa.array([], pa.int64()), "near": pa.array([], pa.string())})


def count_runs(texts: DataFrame, text: str = "text") -> DataFrame:
    """How often each run of letters occurs in all texts, A-Z in lower case: columns ``word`` and ``n``."""
    runs = texts.select(F.explode(F.regexp_extract_all(text, F.lit(RUN), F.lit(0))).alias("word"))
    as_written = runs.groupBy("word").agg(F.count("*").alias("n"))
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase).alias("word")
    return as_written.groupBy(lower).agg(F.sum("n").alias("n"))


def letters(words: list[str]) -> np.ndarray:
    """A row of letter codes per word, filled up with zeros."""
    codes = np.array([word.encode("latin-1") for word in words], dtype=np.bytes_)
    return codes.view(np.uint8).reshape(len(words), -1)


def _meetings(batches):
    """Every word under the key of its block and under those with one letter of a group taken away."""
    for batch in batches:
        if not len(batch):
            continue
        words = batch["word"].to_pylist()
        joined = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
        counts = np.bincount(owner * GROUPS + joined % GROUPS, minlength=len(words) * GROUPS).reshape(-1, GROUPS)
        own = counts.astype(np.uint64) @ KEYS
        row, group = np.nonzero(counts)
        rows = np.concatenate([np.arange(len(words)), row])
        keys = np.concatenate([own, own[row] - KEYS[group]]).view(np.int64)
        gone = np.concatenate([np.full(len(words), WHOLE), group]).astype(np.int32)
        met = batch.take(pa.array(rows))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(gone), met["word"], met["n"]],
                                         ["key", "gone", "word", "n"])


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often every word has each letter that occurs in any of them."""
    used = np.unique(codes)
    used = used[used > 0]
    column = np.zeros(256, np.int64)
    column[used] = np.arange(1, len(used) + 1)
    counts = np.zeros((len(codes), len(used) + 1), np.float32)
    rows = np.arange(len(codes))
    for place in codes.T:
        counts[rows, column[place]] += 1
    return counts[:, 1:]


def close_pairs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows, the earlier one first, whose letter counts have a squared distance of at most 2."""
    squares = (counts * counts).sum(axis=1, dtype=np.float32)[:, None]
    one = np.ones_like(squares)
    # The product of these is 2ab - aa - bb, the squared distance below zero; whole numbers, so it is exact.
    left, right = np.hstack([2 * counts, squares, one]), np.hstack([counts, -one, -squares]).T
    firsts, seconds = [], []
    for row in range(0, len(counts), TILE):
        for column in range(row, len(counts), TILE):
            near = np.flatnonzero(left[row:row + TILE] @ right[:, column:column + TILE] >= -2)
            first, second = np.divmod(near, min(TILE, len(counts) - column))
            first, second = first + row, second + column
            later = first < second
            firsts.append(first[later])
            seconds.append(second[later])
    return np.concatenate(firsts), np.concatenate(seconds)


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words, as rows of codes, have the same length and differ in exactly one place."""
    differ = a != b
    return (differ.sum(axis=1) == 1) & ~(differ & ((a == 0) | (b == 0))).any(axis=1)


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether the second word is the first one with one letter more."""
    ahead = np.hstack([long[:, 1:], np.zeros((len(long), 1), np.uint8)])
    same = np.cumprod(short == long, axis=1).sum(axis=1)  # the common beginning
    rest = np.cumprod((short == ahead)[:, ::-1], axis=1).sum(axis=1)  # the common end, with the filling
    longer = (long > 0).sum(axis=1) == (short > 0).sum(axis=1) + 1
    return longer & (same + rest >= short.shape[1])


def near_words(codes: np.ndarray, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows that are one edit apart, each pair once over all keys under which it meets.

    ``gone`` has no row of a smaller number after one of a larger.
    """
    first, second = close_pairs(letter_counts(codes))
    a, b = gone[first], gone[second]
    # Words of one block meet under several keys; the one without their first group counts.
    lowest = np.where(codes > 0, codes % GROUPS, GROUPS).min(axis=1)
    swapped = np.flatnonzero((a != WHOLE) & ((a != b) | (a == lowest[first])))
    swapped = swapped[one_replaced(codes[first[swapped]], codes[second[swapped]])]
    added = np.flatnonzero((a == WHOLE) & (b != WHOLE))
    added = added[one_inserted(codes[first[added]], codes[second[added]])]
    found = np.concatenate([swapped, added])
    return first[found], second[found]


def _compare(meeting: pa.Table) -> pa.Table:
    """For every word of a meeting that has near words there: their number, and the most frequent one."""
    if len(meeting) == 1:
        return NOTHING
    meeting = meeting.take(pa.array(np.argsort(meeting["gone"].to_numpy(), kind="stable")))
    words, times = meeting["word"].to_pylist(), meeting["n"].to_numpy()
    first, second = near_words(letters(words), meeting["gone"].to_numpy())
    if meeting["low"][0].as_py() != meeting["high"][0].as_py():
        part = meeting["part"].to_numpy()
        across = part[first] != part[second]
        first, second = first[across], second[across]
    if not len(first):
        return NOTHING
    first, second = np.concatenate([first, second]), np.concatenate([second, first])
    order = np.array(sorted(range(len(words)), key=lambda at: (-times[at], words[at])), dtype=np.int64)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    best = np.full(len(words), len(words))
    np.minimum.at(best, first, rank[second])
    many = np.bincount(first, minlength=len(words))
    found = np.flatnonzero(many)
    best = order[best[found]]
    return pa.table({"word": meeting["word"].take(pa.array(found)), "n_near": many[found], "n": times[best],
                     "near": meeting["word"].take(pa.array(best))})


def near_counts(words: DataFrame) -> DataFrame:
    """Every word's number of near words and the most frequent of them: ``word``, ``n_near``, ``best``."""
    met = stored(words.mapInArrow(_meetings, MEETINGS), "meetings")
    # A meeting with too many words for a task is cut into parts; every two parts meet, and each meets itself.
    large = met.groupBy("key").agg(F.ceil(F.count("*") / MEETING_WORDS).cast("int").alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    dealt = (met.join(stored(large, "large_meetings"), "key", "left")
             .withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("key", "gone", "word", "n", "part", F.least("part", "other").alias("low"),
                     F.greatest("part", "other").alias("high")))
    found = dealt.groupBy("key", "low", "high").applyInArrow(_compare, FOUND)
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("near").alias("word"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from every word to the last one: columns ``word`` and ``root``.

    Every turn doubles the distance. A form is at least twice as frequent as
    its word, so there are no circles and only few turns.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(roots.join(onward, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                       "roots")
        roots = ahead.drop("moved")
        if ahead.where("moved").isEmpty():
            return roots


def spelling_variants(texts: DataFrame, text: str = "text") -> DataFrame:
    """Every word of the texts with the more usual word that it may be a misspelling of.

    Words are runs of letters (A-Z in lower case) with at least five letters
    and three occurrences. The result has, per word: ``form``, the most frequent
    of the words one letter away, if it occurs at least twice as often (ties to
    the smaller word), else NULL; ``root``, where following the forms ends, the
    word itself without one; its occurrences ``n``; the number of words one
    letter away ``n_near``; and the occurrences of its form, ``form_n``.

    NULL texts and those without letters have no words; repeated rows count as
    often as they come; other columns are not read. An empty table gives no rows.
    """
    counted = count_runs(texts, text).where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_TIMES))
    words = stored(counted, "words")
    usual = F.col("best.less") * -1 >= 2 * F.col("n")
    near = stored(words.join(near_counts(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.word")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "near_words")
    roots = last_forms(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
