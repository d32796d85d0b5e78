"""Exact top-k search by inner product, without random access to the vectors.

Vectors are dealt into blocks. In each block every dimension is a sorted list.
For a query the lists are read from the end that scores highest, a stretch of
all lists at a time. What has been read gives each vector a lower and an upper
bound of its score; reading stops when few vectors can still be among the best
k, and only vectors whose upper bound reaches the k-th lower bound get their
final score. All queries read the same stretches, so a stretch is laid out once
and the bounds of many queries are one matrix product. Queries are dealt into
blocks too, so no task holds more than one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.storage import stored

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096
QUERIES_AT_ONCE = 64
FIRST_STRETCH = 7 / 8  # bounds cost the same at any depth, and deeper reading brings them closer together
FEW = 1 / 8  # scoring more of the vectors one by one costs more than the bounds of another stretch
NO_ID = np.iinfo(np.int64).max


class SortedLists:
    """A block of whole-number vectors as one sorted list per dimension, to be searched for ``queries``."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray):
        # No sum of products, however far the lists are read, is larger than this.
        most = np.abs(queries.astype(np.float64)).sum(axis=1).max() * np.abs(vectors.astype(np.float64)).max(initial=0)
        kind = np.float32 if most < 2 ** 24 else np.float64  # both are exact for whole numbers in their range
        self.rounding = 0.0 if most < 2 ** 53 else most * queries.shape[1] * 2.0 ** -50
        self.ids, self.vectors, self.queries = ids, vectors.astype(kind), queries
        self.exact = self.vectors if most < 2 ** 53 else vectors
        self.rising = np.argsort(vectors.T, axis=1).astype(np.int32)

    def read(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the first ``depth`` entries of each list tell of all values; the last value read, and the list's last.

        The lists from their highest value down come first, then those from
        their lowest up. An unread value counts as the last one read.
        """
        known = np.empty((2, *self.rising.shape), self.vectors.dtype)
        read, last = np.empty((2, 2, len(self.rising)), self.vectors.dtype)
        for at, rising in enumerate(self.rising):
            for end, order in enumerate((rising[::-1], rising)):
                values = self.vectors[order, at]
                read[end, at], last[end, at] = values[depth - 1], values[-1]
                known[end, at] = values[depth - 1]
                known[end, at, order[:depth]] = values[:depth]
        return known.reshape(-1, len(self.ids)), read.ravel(), last.ravel()

    def best(self, k: int, own: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each query's position with the positions and scores of its k best vectors, ties to the smaller id.

        ``own`` has the position of every query's own vector, which is left out, or -1.
        """
        many = len(self.ids)
        waiting, depth = np.arange(len(self.queries)), max(1, int(many * FIRST_STRETCH))
        while len(waiting):
            stretch, unsettled = self.read(depth), []
            for start in range(0, len(waiting), QUERIES_AT_ONCE):
                some = waiting[start:start + QUERIES_AT_ONCE]
                left = self.left(some, own[some], k, *stretch)
                settled = (left.sum(axis=1) <= many * FEW) | (depth == many)
                unsettled.append(some[~settled])
                for query, possible in zip(some[settled], left[settled]):
                    yield query, *self.scored(query, np.flatnonzero(possible), k)
            del stretch  # only one is held at a time
            waiting, depth = np.concatenate(unsettled), min(2 * depth, many)

    def left(self, some: np.ndarray, own: np.ndarray, k: int,
             known: np.ndarray, read: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Which vectors can be among the k best of some of the queries, one row for each query."""
        # A positive weight reads a list from its highest value down, a negative one from its lowest up.
        queries = self.queries[some].astype(known.dtype)
        weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        upper = weights @ known
        inside = np.flatnonzero(own >= 0)
        upper[inside, own[inside]] = -np.inf
        if len(self.ids) <= k:
            return upper > -np.inf
        leaders = known.T[np.argpartition(upper, -k, axis=1)[:, -k:]]
        # For a lower bound, what may be unread counts as the last value of its list.
        lower = np.where(leaders == read, last, leaders) @ weights[:, :, None]
        return upper >= lower.min(axis=1) - self.rounding

    def scored(self, query: int, left: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best of the vectors that are left."""
        scores = (self.exact[left] @ self.queries[query].astype(self.exact.dtype)).astype(np.int64)
        chosen = np.lexsort((self.ids[left], -scores))[:k]
        return left[chosen], scores[chosen]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def top_k(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int = 5) -> DataFrame:
    """The k best partners of every query row among all other rows.

    ``vector`` is an array of whole numbers whose inner products fit in 64
    bits; rows with a NULL vector take no part, and vectors are compared with
    those of their own length only. The result has ``query_id``, ``rank``
    (from 1), the partner's ``key`` and ``score``; ties go to the smaller key,
    rows without a key last. Repeated rows are rows of their own. An empty
    table gives an empty result.
    """
    rows = vectors.where(F.col(vector).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("width"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "vectors")
    size = rows.agg(F.count("*").alias("all"), F.count_if("is_query").alias("queries")).first()
    blocks = [max(1, -(-size["all"] // BLOCK_VECTORS)), max(1, -(-size["queries"] // BLOCK_QUERIES))]

    def dealt(frame: DataFrame, own: int, other: int, own_name: str, other_name: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return (frame.withColumn(own_name, F.pmod(F.xxhash64("row"), F.lit(own)).cast("int"))
                .withColumn(other_name, F.explode(F.sequence(F.lit(0), F.lit(other - 1)))))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(candidates):
            ids = candidates["id"].fill_null(NO_ID).to_numpy()
            numbers = candidates["row"].to_numpy()
            position = {number: at for at, number in enumerate(numbers.tolist())}
            asking = queries["row"].to_numpy()
            names = queries["id"].fill_null(NO_ID).to_numpy()
            lists = SortedLists(_matrix(candidates["vector"]), ids, _matrix(queries["vector"]))
            for query, at, scores in lists.best(k, np.array([position.get(number, -1) for number in asking.tolist()])):
                found.append((np.full(len(at), asking[query]), np.full(len(at), names[query]),
                              ids[at], numbers[at], scores))
        columns = [np.concatenate(part) for part in zip(*found)] if found else [np.empty(0, np.int64)] * 5
        return pa.table({name: pa.array(column, pa.int64()) for name, column in
                         zip(("query_row", "query_id", "id", "row", "score"), columns)})

    groups = ["width", "query_block", "block"]
    queries = dealt(rows.where("is_query"), blocks[1], blocks[0], "query_block", "block")
    candidates = dealt(rows, blocks[0], blocks[1], "block", "query_block")
    found = queries.groupBy(*groups).cogroup(candidates.groupBy(*groups)).applyInArrow(
        search, "query_row long, query_id long, id long, row long, score long")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "id", "row")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.nullif("query_id", F.lit(int(NO_ID))).alias("query_id"), "rank",
                         F.nullif("id", F.lit(int(NO_ID))).alias(key), "score")
