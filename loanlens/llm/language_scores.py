"""Log probabilities of texts under a recurrent language model and word frequencies.

Three passes over the documents: count all words of the training texts; train
the recurrent model on every training text, each task on its own share from the
same start, and average the results; score every whole text.

The recurrent model names the most frequent words, as many as the texts have
and it can hold. It gives the others one shared probability, which is divided
among them by their counts. Counts of
frequent words travel with the tasks, in tables of bounded size. Rare words are
joined with the full count table, where none of them is common enough to
overload a task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.recurrent_model import WORDS, Trainer, Weights, score
from loanlens.llm.storage import stored
from loanlens.llm.words import portions, split_words

FREQUENT_SHARE = 1_000_000  # words that are at least one token in so many; there can't be more of them than that
TASK_TOKENS = 1_000_000  # with fewer, a task would write more weights than it reads text, and learn little
SLICE = 8192  # weights that are sent and added up together
SLICES = "slice int, weights binary, tokens long"
LOG_10 = math.log(10)
SQL_TYPES = {pa.int64(): "long", pa.float64(): "double", pa.binary(): "binary"}
SCORED = pa.schema([
    ("row", pa.int64()), ("word", pa.binary()), ("times", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()),
    ("known", pa.int64()), ("others", pa.int64()), ("base", pa.float64()), ("share", pa.float64()),
    ("recurrent", pa.float64())])


def tokens(batch: pa.RecordBatch, text: str | int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """The words of the batch's texts, A-Z in lower case, and their ends, as from ``split_words``, in portions."""
    for part in portions(batch, text):
        yield split_words(pc.ascii_lower(part[text]))


def count_words(texts: DataFrame, text: str = "text") -> DataFrame:
    """How often each word and the end of a text occur: columns ``word`` (binary) and ``count``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, numbers, _ in tokens(batch, 0):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.binary()), pa.array(np.bincount(numbers, minlength=len(words)))],
                    ["word", "count"])

    return texts.select(text).mapInArrow(count, "word binary, count long").groupBy("word").agg(
        F.sum("count").alias("count"))


@dataclass
class LanguageModel:
    """Counts of the frequent words, totals over all words, and the recurrent model's weights."""

    frequent: dict[bytes, int]
    counts: np.ndarray
    total: int
    distinct: int
    weights: Weights

    @property
    def other_total(self) -> int:
        """Training tokens that the recurrent model has no name for."""
        return self.total - int(self.counts[:self.weights.named].sum())

    @property
    def other_distinct(self) -> int:
        return self.distinct - self.weights.named

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Each word's rank by frequency; the number of frequent words for all others."""
        get, other = self.frequent.get, len(self.counts)
        return np.fromiter(map(get, words, repeat(other)), np.int32, len(words))


def _training(model: LanguageModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weights after all texts of the task in slices, each with the number of tokens."""
    trainer, many = Trainer(model.weights.from_flat(model.weights.flat())), 0
    for batch in batches:
        if not len(batch):
            continue
        texts, lengths = zip(*((np.minimum(model.numbers(words), model.weights.named)[found], long)
                               for words, found, long in tokens(batch, 0)))
        words = np.concatenate(texts)
        trainer.train(words, np.concatenate(lengths))
        many += len(words)
    if many:
        weights = trainer.weights.flat()
        slices = [weights[start:start + SLICE].tobytes() for start in range(0, len(weights), SLICE)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(slices)), pa.int32()), pa.array(slices, pa.binary()),
             pa.array([many] * len(slices), pa.int64())], ["slice", "weights", "tokens"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The average of every slice, weighted by tokens; all rows of a slice are in one task."""
    totals: dict[int, np.ndarray] = {}
    tokens_of: Counter[int] = Counter()
    for batch in batches:
        for number, weights, count in zip(*(batch[name].to_pylist() for name in ("slice", "weights", "tokens"))):
            totals[number] = totals.get(number, 0) + np.frombuffer(weights, np.float32).astype(np.float64) * count
            tokens_of[number] += count
    averages = [(total / tokens_of[number]).astype(np.float32).tobytes() for number, total in totals.items()]
    yield pa.RecordBatch.from_arrays(
        [pa.array(totals.keys(), pa.int32()), pa.array(averages, pa.binary()),
         pa.array([tokens_of[number] for number in totals], pa.int64())], ["slice", "weights", "tokens"])


def fit_language_model(texts: DataFrame, text: str = "text") -> tuple[LanguageModel, DataFrame]:
    """Learn from all texts of a table; returns the model and the table of all word counts."""
    counts = stored(count_words(texts, text), "word_counts")
    size = counts.agg(F.sum("count").alias("total"), F.count("*").alias("distinct")).first()
    least = (size["total"] or 0) // FREQUENT_SHARE + 1
    top = sorted(counts.where(F.col("count") >= least).collect(), key=lambda row: (-row["count"], bytes(row["word"])))
    frequent = {bytes(row["word"]): number for number, row in enumerate(top)}
    ranked = np.array([row["count"] for row in top], dtype=np.int64)
    named = np.append(ranked[:WORDS], (size["total"] or 0) - ranked[:WORDS].sum())
    model = LanguageModel(frequent, ranked, size["total"] or 0, size["distinct"], Weights.initial(named))
    shares = texts.select(text).coalesce(model.total // TASK_TOKENS + 1)
    trained = stored(shares.mapInArrow(lambda batches: _training(model, batches), SLICES), "trained")
    # Averaged slice by slice, so that neither a task nor the driver gets the weights of all tasks.
    tasks = trained.where("slice = 0").count()
    if tasks:
        slices = trained.repartition(tasks, "slice").mapInArrow(_added, SLICES).collect()
        slices.sort(key=lambda row: row["slice"])
        model.weights = model.weights.from_flat(np.frombuffer(b"".join(row["weights"] for row in slices), np.float32))
    return model, counts


def _rows(**columns: pa.Array) -> pa.RecordBatch:
    """Rows of ``SCORED`` with the given columns; the others are NULL."""
    nothing = pa.nulls(len(columns["row"]))
    return pa.RecordBatch.from_arrays([columns.get(field.name, nothing).cast(field.type) for field in SCORED], schema=SCORED)


def _scored(model: LanguageModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text a row with what the task knows, and a row for each of its rare words.

    The first kind has no word of its own; its number stands in, so that these
    rows spread over all tasks of the join.
    """
    logs = np.append(np.log10(model.counts + 1.0), 0.0)
    frequent = len(model.counts)
    for batch in batches:
        if not len(batch):
            continue
        texts, lengths, sums, first = [], [], [], 0
        for words, found, long in tokens(batch, "text"):
            ranks = model.numbers(words)
            number, starts = ranks[found], np.cumsum(long) - long
            values, unnamed = logs[number], number >= model.weights.named
            sums.append([np.add.reduceat(column, starts, dtype=kind) for column, kind in (
                (number < frequent, np.int64), (unnamed, np.int64), (values, float), (values * unnamed, float))])
            texts.append(np.minimum(number, model.weights.named))  # the words themselves would take ten times the memory
            lengths.append(long)
            at = np.flatnonzero(number == frequent)
            owners = np.searchsorted(starts, at, side="right") - 1
            pairs, times = np.unique(owners * len(words) + found[at], return_counts=True)
            owners, rare = np.divmod(pairs, len(words))
            yield _rows(row=batch["row"].slice(first, len(long)).take(pa.array(owners)),
                        word=pa.array(words, pa.binary()).take(pa.array(rare)), times=pa.array(times))
            first += len(long)
        lengths = np.concatenate(lengths).astype(np.int64)
        known, others, bases, shares = (pa.array(np.concatenate(column)) for column in zip(*sums))
        recurrent = score(model.weights, np.concatenate(texts), lengths) / LOG_10
        yield _rows(row=batch["row"], word=pa.array([b" %d" % row for row in batch["row"].to_pylist()], pa.binary()),
                    doc_id=batch["doc_id"], n_tokens=pa.array(lengths), known=known, others=others, base=bases,
                    share=shares, recurrent=pa.array(recurrent))


def score_texts(documents: DataFrame, learn_from: Column) -> DataFrame:
    """Log10 probabilities of every document's whole text, learned from those that fit ``learn_from``.

    ``documents`` needs ``doc_id`` and ``text``. The result has ``doc_id``,
    ``n_tokens`` (words and the end), ``n_known`` (tokens that occur in the
    training texts), ``train_tokens``, ``base_score`` (add-one word
    frequencies) and ``score`` (the recurrent model). A NULL or empty text has
    only its end. Repeated rows are scored as often as they come; without
    training texts every token has the probability of an unknown one.
    """
    model, counts = fit_language_model(documents.where(learn_from).select("text"))
    numbered = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    rows = numbered.mapInArrow(
        lambda batches: _scored(model, batches), ", ".join(f"{field.name} {SQL_TYPES[field.type]}" for field in SCORED))
    joined = rows.join(counts, "word", "left")
    rare = F.coalesce(F.sum(F.col("times") * F.log10(F.col("count") + 1.0)), F.lit(0.0))
    sums = joined.groupBy("row").agg(
        *(F.max(name).alias(name) for name in ("doc_id", "n_tokens", "known", "others", "base", "share", "recurrent")),
        rare.alias("rare"), F.coalesce(F.sum(F.when(F.col("count").isNotNull(), F.col("times"))), F.lit(0)).alias("more"))
    unseen = math.log10(model.total + model.distinct + 1)
    within = math.log10(model.other_total + model.other_distinct + 1)
    return sums.select(
        "doc_id", "n_tokens", (F.col("known") + F.col("more")).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("rare") - F.col("n_tokens") * unseen).alias("base_score"),
        (F.col("recurrent") + F.col("share") + F.col("rare") - F.col("others") * within).alias("score"))
