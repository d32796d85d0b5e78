"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted to all vectors. Nearest entries are found exactly by
walking lists: every entry has a list of all entries by their distance from it.
A search measures along the list of the nearest entry so far. When it finds a
nearer one it goes on in that one's list, past what it has measured already. An
entry that is more than twice as far from the current one as the vector is
can't be nearer to the vector, nor can those behind it, so the search ends there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.exact_topk import usable, whole_numbers
from loanlens.llm.storage import stored

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
LARGEST = 2 ** 26  # squared distances of whole numbers below it fit in 64 bits
STRETCH = 16  # list places that are measured at once
SEARCHES_AT_ONCE = 4096
BEYOND = np.iinfo(np.int64).max


class Codebook:
    """Entries for one part of the vectors, whole numbers, each with its list of neighbours."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = entries[:, None] - entries[None]
        apart = np.einsum("ijk,ijk->ij", apart, apart)
        order = np.argsort(apart, axis=1, kind="stable")
        # Lists are filled up to whole stretches with places that are never within reach.
        filling = ((0, 0), (0, -len(entries) % STRETCH))
        self.lists = np.pad(order, filling)
        self.apart = np.pad(np.take_along_axis(apart, order, axis=1), filling, constant_values=BEYOND)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every vector, ties to the first, and its squared distance."""
        found = [self._search(vectors[start:start + SEARCHES_AT_ONCE])
                 for start in range(0, len(vectors), SEARCHES_AT_ONCE)]
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, np.int64),) * 2

    def _distance(self, entry: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        difference = self.entries[entry] - vectors
        return np.einsum("ij,ij->i", difference, difference)

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best = np.zeros(len(vectors), np.int64)
        distance = self._distance(best, vectors)
        measured = np.zeros((len(vectors), len(self.entries)), bool)
        measured[:, 0] = True
        place = np.zeros(len(vectors), np.int64)
        active = np.arange(len(vectors))
        while len(active):
            places = place[active, None] + np.arange(STRETCH)
            listed = self.lists[best[active, None], places]
            within = self.apart[best[active, None], places] <= 4 * distance[active, None]
            row, column = np.nonzero(within & ~measured[active[:, None], listed])
            new = listed[row, column]
            measured[active[row], new] = True
            distances = np.full(listed.shape, BEYOND)
            distances[row, column] = self._distance(new, vectors[active[row]])
            least = distances.min(axis=1)
            entry = np.where(distances == least[:, None], listed, len(self.entries)).min(axis=1)
            nearer = (least < distance[active]) | ((least == distance[active]) & (entry < best[active]))
            jumped = active[nearer]
            best[jumped], distance[jumped], place[jumped] = entry[nearer], least[nearer], 0
            walked = active[~nearer & within[:, -1]]
            place[walked] += STRETCH
            walked = walked[place[walked] < self.lists.shape[1]]
            active = np.concatenate([jumped, walked])
        return best, distance


def _parts(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch, cut into parts: part, row, component."""
    values = batch["vector"].flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(batch), PARTS, -1).transpose(1, 0, 2)


def _moved(vectors: DataFrame, books: list[Codebook]) -> list[Codebook]:
    """Codebooks whose entries are the rounded-down averages of the parts nearest to them."""
    width = books[0].entries.shape[1]
    names = [f"c{place}" for place in range(width)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((PARTS, len(books[0].entries), width + 1), np.int64)
        for batch in batches:
            for total, book, part in zip(totals, books, _parts(batch)):
                np.add.at(total, book.nearest(part)[0], np.pad(part, ((0, 0), (0, 1)), constant_values=1))
        part, entry = np.nonzero(totals[:, :, -1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), *(pa.array(column) for column in totals[part, entry].T)],
            ["part", "entry", *names, "many"])

    columns = [*names, "many"]
    sums = (vectors.select("vector").mapInArrow(add_up, ", ".join(f"{name} long" for name in ["part", "entry", *columns]))
            .groupBy("part", "entry").agg(*(F.sum(name).alias(name) for name in columns)))
    entries = [book.entries.copy() for book in books]
    for part, entry, *total, many in sums.collect():  # a row per codebook entry at most
        entries[part][entry] = np.array(total) // many
    return [Codebook(moved) for moved in entries]


def fit_codebooks(vectors: DataFrame) -> list[Codebook]:
    """A codebook per part, fitted to the whole-number ``vector`` of all rows.

    They start as the vectors of the smallest ``vec_id`` and move in four rounds.
    """
    first = vectors.select("vec_id", "vector").orderBy(F.col("vec_id").isNull(), "vec_id", "vector").limit(ENTRIES)
    start = np.array([row["vector"] for row in first.collect()], np.int64)
    books = [Codebook(part) for part in start.reshape(len(start), PARTS, -1).transpose(1, 0, 2)]
    for _ in range(ROUNDS):
        books = _moved(vectors, books)
    return books


def digest(books: list[Codebook]) -> str:
    """SHA-256 of all components of all entries, in order."""
    return hashlib.sha256(",".join(str(value) for book in books for value in book.entries.ravel().tolist())
                          .encode()).hexdigest()


def whole_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """``vec_id``, ``label`` and the ``vector`` in steps of 1/1024, of the rows that can be encoded."""
    kept = rows.where(usable(F.col(vector)) & (F.size(vector) > 0) & (F.size(vector) % PARTS == 0))
    return kept.select("vec_id", "label", F.transform(whole_numbers(F.col(vector), SCALE), lambda number: F.when(
        F.abs(number) < LARGEST, number).otherwise(F.raise_error(F.lit("a vector component is too large")))
    ).alias("vector"))


def encode_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """A code of four bytes for every vector, as hex digits, with the error that it brings.

    ``rows`` needs ``vec_id``, ``label`` and the ``vector``, whose length is a
    multiple of four. The result has ``vec_id``, ``code``, ``error`` (squared
    distance from the decoded vector, in steps of 1/1024), ``label_error``
    (summed over all rows of the label; NULL is a label too) and
    ``codebooks_sha256``, which tells codes of different codebooks apart.

    Vectors that are NULL, empty, of another length than the first one (by id)
    or of one that can't be cut in four are left out, as are those with a NULL
    or non-finite component; a component of 65,536 or more is an error. Repeated
    rows count as often as they come, and a NULL id is the last one. With fewer
    vectors than entries each starts one. An empty table gives no codes.
    """
    vectors = stored(whole_vectors(rows, vector), "vectors")
    first = vectors.orderBy(F.col("vec_id").isNull(), "vec_id", "vector").first()
    if first is None:
        return vectors.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                              F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    vectors = vectors.where(F.size("vector") == len(first["vector"]))
    books = fit_codebooks(vectors)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = zip(*(book.nearest(part) for book, part in zip(books, _parts(batch))))
            texts = [row.tobytes().hex() for row in np.stack(codes, axis=1).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.array(texts, pa.string()), pa.array(sum(errors))],
                ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    encoded = stored(vectors.mapInArrow(encode, f"vec_id long, label {label}, code string, error long"), "codes")
    totals = stored(encoded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors")
    return encoded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
