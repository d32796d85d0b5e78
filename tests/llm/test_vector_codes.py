"""Vector codes against a plain search over all entries."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from loanlens.llm.vector_codes import Codebook, encode_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def _plain(rows: list[tuple]) -> dict[int, tuple[str, int, int]]:
    """Code, error and label error of each vector, measuring every entry."""
    rows = sorted(rows, key=lambda row: row[0])
    vectors = np.floor(np.array([row[1] for row in rows], np.float32).astype(float) * 1024).astype(np.int64)
    codes, errors = [], 0
    for part in np.split(vectors, 4, axis=1):
        entries = part[:256].copy()
        for turn in range(5):
            distances = ((part[:, None] - entries) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            for entry in set(nearest.tolist()) if turn < 4 else ():
                entries[entry] = part[nearest == entry].sum(axis=0) // (nearest == entry).sum()
        codes.append(nearest)
        errors = errors + distances.min(axis=1)
    by_label = Counter()
    for row, error in zip(rows, errors.tolist()):
        by_label[row[2]] += error
    return {row[0]: ("".join(f"{code[at]:02x}" for code in codes), int(errors[at]), by_label[row[2]])
            for at, row in enumerate(rows)}


def _found(frame) -> dict[int, tuple[str, int, int]]:
    return {row["vec_id"]: (row["code"], row["error"], row["label_error"]) for row in encode_vectors(frame).collect()}


def test_search_finds_the_first_of_the_nearest_entries():
    random = np.random.default_rng(3)
    entries = random.integers(-4, 5, (256, 3))  # a coarse grid has many ties and equal entries
    vectors = random.integers(-9, 10, (500, 3))
    found, distance = Codebook(entries).nearest(vectors)
    distances = ((vectors[:, None] - entries) ** 2).sum(axis=2)
    assert (found == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


@pytest.mark.parametrize("many", [1, 40, 700])
def test_codes_and_errors(spark, many):
    random = np.random.default_rng(many)
    rows = [(int(at) * 3 - 50, random.normal(0, 0.2, 8).round(2).tolist(), [None, 1, 2][at % 3], "own") for at in range(many)]
    assert _found(spark.createDataFrame(rows, SCHEMA).repartition(3)) == _plain(rows)


def test_odd_vectors_are_left_out(spark):
    good = [(1, [0.5] * 8, None, None), (2, [-0.5] * 8, None, None)]
    odd = [(3, None, 1, None), (4, [], 1, None), (5, [None] * 8, 1, None), (6, [float("nan")] * 8, 1, None),
           (7, [float("inf")] + [0.0] * 7, 1, None), (8, [0.1] * 12, 1, None), (9, [0.1] * 7, 1, None)]
    assert _found(spark.createDataFrame(good + odd, SCHEMA)) == _plain(good)
    assert _found(spark.createDataFrame([], SCHEMA)) == {}
    twice = encode_vectors(spark.createDataFrame(good + good, SCHEMA)).collect()
    assert sorted(row["vec_id"] for row in twice) == [1, 1, 2, 2]
