"""Near duplicates, connected components, exact search and the corpus pipeline's pieces."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_near_duplicates
from loanlens.llm import exact_topk
from loanlens.llm.components import connected_components
from loanlens.llm.exact_topk import SortedLists, top_k, usable, whole_numbers
from loanlens.llm.near_duplicates import drop_near_duplicates, linked, near_duplicates, spanning_links


def _shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(zip(*(words[i:] for i in range(5)))) if len(words) > 4 else frozenset([tuple(words)] if words else [])


def _groups(rows: list[tuple[int, str | None]]) -> dict[int, int]:
    """Smallest id reachable, comparing every pair of made-up documents."""
    sets = {i: _shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


@pytest.fixture(scope="module")
def documents(spark):
    random.seed(8)
    rows = []
    for family in range(6):
        words = [f"w{random.randint(0, 400)}" for _ in range(120)]
        for _ in range(12):
            words = list(words)  # each copy changes a word of the one before, so the family is a chain
            words[random.randrange(120)] = f"new{len(rows)}"
            rows.append((len(rows) + 10, " ".join(words)))
    rows += [(1, None), (2, ""), (3, "One two"), (4, "one  TWO"), (5, "\n\t"), (6, rows[0][1].upper())]
    return rows, spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("copy", F.lit("own"))


def test_near_duplicates_against_all_pairs(documents):
    rows, frame = documents
    found = near_duplicates(frame).collect()
    assert {row["doc_id"]: row["component_id"] for row in found} == _groups(rows)
    assert {row["doc_id"]: row["n_shingles"] for row in found} == {i: len(_shingles(text)) for i, text in rows}


def test_one_document_of_each_group_stays(documents):
    rows, frame = documents
    kept = drop_near_duplicates(frame.union(frame))
    groups = _groups(rows)
    assert kept.columns == ["doc_id", "text", "copy"]
    assert sorted(row["doc_id"] for row in kept.collect()) == sorted(i for i in groups if groups[i] == i)
    assert drop_near_duplicates(frame.limit(0)).count() == 0


def test_limit_of_similarity(spark):
    words = [f"w{i}" for i in range(104)]
    close = words[:94] + [f"new{i}" for i in range(10)]  # 90 of 110 shingles in common
    frame = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(close))], "doc_id bigint, text string")
    assert [row["doc_id"] for row in keep_one_of_near_duplicates(spark, frame, "").collect()] == [1]
    assert drop_near_duplicates(frame, min_percent=85).count() == 2


def test_repeated_ids_of_different_texts_both_stay(spark):
    rows = [(1, "a b c d e f"), (1, "u v w x y z"), (None, "one two three four five"), (2, "One two three four five")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(row["text"] for row in kept) == ["One two three four five", "a b c d e f", "u v w x y z"]


def test_links_of_sets():
    random_ = np.random.default_rng(9)
    sets = [np.unique(random_.integers(0, 12, n).astype(np.uint64)) for n in random_.integers(1, 30, 60)]
    links = linked(sets)
    for a, left in enumerate(sets):
        for b, right in enumerate(sets):
            assert links[a, b] == (100 * len(np.intersect1d(left, right)) >= 85 * len(np.union1d(left, right)))
    chain = np.eye(5, dtype=bool) | np.eye(5, k=1, dtype=bool) | np.eye(5, k=-1, dtype=bool)
    assert spanning_links(np.array([9, 3, 5, 1, 7]), chain)[:, 1].tolist() == [1] * 4


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 240)] + [(5, 5), (8, 7), (8, 7)]
    random.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert len(found) == 61 + 42
    assert all(row["component"] == (100 if 100 <= row["node"] <= 160 else 7) for row in found)
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_exact_search_against_brute_force(spark):
    random_ = np.random.default_rng(10)
    vectors = random_.normal(0, 0.2, (700, 6)).round(1)  # rounded, so that many scores tie
    rows = [(i, [float(x) for x in vector], "x") for i, vector in enumerate(vectors)]
    odd = [(1000, None, "x"), (1050, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (1100, [float("nan")] * 6, "x"),
           (1150, [float("inf")] * 6, "x"), (1200, [0.0] * 6, "x"), (1250, [2.0, 1.0], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, v array<float>, score string")
    frame = frame.where(usable(F.col("v"))).withColumn("v", whole_numbers(F.col("v")))
    whole = {i: np.floor(256 * np.float32(v).astype(float)).astype(int) for i, v, _ in [*rows, odd[4]]}
    expected = []
    for query in [i for i in whole if i % 50 == 0]:
        scores = sorted((-int(whole[query] @ vector), i) for i, vector in whole.items() if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    found = [tuple(row) for row in top_k(frame, "vec_id", "v", F.col("vec_id") % 50 == 0).collect()]
    assert sorted(found) == sorted(expected)  # the vector of another length has no partner
    assert top_k(frame.limit(0), "vec_id", "v", F.lit(True)).count() == 0


@pytest.mark.parametrize("largest", [3, 2 ** 8, 2 ** 20, 2 ** 29])
def test_sorted_lists_find_the_best_of_small_and_large_numbers(largest):
    random_ = np.random.default_rng(11)
    vectors = random_.integers(-largest, largest, (300, 5), endpoint=True)
    vectors[100:250] = vectors[7]  # most rows are one vector, so half of all bounds tie
    queries = np.vstack([vectors[:90], np.zeros((1, 5), np.int64), -vectors[7:8]])
    own = np.array([*range(90), -1, -1])
    ids = random_.permutation(300) // 2  # every id comes twice
    found = {query: (at, scores) for query, at, scores in SortedLists(vectors, ids, queries).best(4, own)}
    assert sorted(found) == list(range(92))
    for query, (at, scores) in found.items():
        exact = vectors @ queries[query]
        others = sorted((-score, ids[i]) for i, score in enumerate(exact.tolist()) if i != own[query])[:4]
        assert [(-score, ids[i]) for i, score in zip(at, scores.tolist())] == others


def test_bounds_leave_few_vectors_to_score(monkeypatch):
    random_ = np.random.default_rng(12)
    vectors = random_.normal(0, 32, (4000, 64)).astype(np.int64)
    left, scored = [], SortedLists.scored
    monkeypatch.setattr(SortedLists, "scored", lambda self, query, some, k: (
        left.append(len(some)), scored(self, query, some, k))[1])
    assert len(list(SortedLists(vectors, np.arange(4000), vectors[:100]).best(5, np.arange(100)))) == 100
    assert sum(left) < 0.05 * 100 * 4000


def test_exact_search_is_the_same_over_any_blocks(spark, monkeypatch):
    vectors = np.random.default_rng(13).integers(-9, 9, (300, 4)).tolist()
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, v array<bigint>")
    whole = sorted(top_k(frame, "vec_id", "v", F.col("vec_id") % 10 == 0).collect())
    monkeypatch.setattr(exact_topk, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(exact_topk, "BLOCK_QUERIES", 12)
    assert sorted(top_k(frame, "vec_id", "v", F.col("vec_id") % 10 == 0).collect()) == whole
    assert len(whole) == 150


def test_exact_search_keeps_rows_without_id_repeated_rows_and_empty_vectors(spark):
    rows = [(None, [3, 1], True), (1, [2, 2], None), (1, [2, 2], True), (2, [0, 0], False), (3, [], True),
            (4, [], False), (5, None, True)]
    frame = spark.createDataFrame(rows, "vec_id bigint, v array<bigint>, asks boolean")
    found = [tuple(row) for row in top_k(frame, "vec_id", "v", F.col("asks"), 3).collect()]
    assert sorted(found, key=str) == sorted([
        (None, 1, 1, 8), (None, 2, 1, 8), (None, 3, 2, 0), (1, 1, 1, 8), (1, 2, None, 8), (1, 3, 2, 0),
        (3, 1, 4, 0)], key=str)
