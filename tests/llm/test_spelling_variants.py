"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from loanlens.llm import spelling_variants as variants

SCHEMA = "doc_id bigint, text string, word string"


def _one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:at] + long[at + 1:] == short for at in range(len(long)))


def _plain(texts: list[str | None]) -> set[tuple]:
    runs = Counter(re.sub("[A-Z]", lambda letter: letter.group().lower(), run)
                   for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    times = {word: n for word, n in runs.items() if n >= 3 and len(word) >= 5}
    near = {word: [other for other in times if _one_edit(word, other)] for word in times}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-times[other], other), default=None)
        forms[word] = best if best and times[best] >= 2 * times[word] else None
    roots = {}
    for word in times:
        roots[word] = word
        while forms[roots[word]]:
            roots[word] = forms[roots[word]]
    return {(word, forms[word], roots[word], times[word], len(near[word]), times.get(forms[word])) for word in times}


def _texts() -> list[str | None]:
    """Made-up words of few letters, many of them misspelled."""
    generator = random.Random(5)
    texts: list[str | None] = [None, "", "1 2 3", "a" * 50_000 + " ", *["Länge LÄNGE lÄnge länge "] * 3, *["y" * 3000] * 3,
                                "planted " * 20, "plantad " * 8, "plontad " * 4]
    for _ in range(60):
        word = "".join(generator.choice("aboé") for _ in range(generator.randint(5, 8)))
        for _ in range(generator.randint(1, 6)):
            texts.append(f"{word}, " * generator.randint(1, 40))
            at = generator.randrange(len(word))
            word = word[:at] + generator.choice(["", "A", "bo", "é"]) + word[at + 1:]
    return texts


@pytest.mark.parametrize("at_once", [variants.MEETING_WORDS, 7])
def test_forms_and_roots(spark, monkeypatch, at_once):
    monkeypatch.setattr(variants, "MEETING_WORDS", at_once)  # a low number cuts meetings into parts
    texts = _texts()
    frame = spark.createDataFrame([(at, text, "own") for at, text in enumerate(texts)], SCHEMA)
    found = variants.spelling_variants(frame).collect()
    expected = _plain(texts)
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)
    assert any(root not in (word, form) for word, form, root, *_ in expected)


def test_texts_without_words(spark):
    assert variants.spelling_variants(spark.createDataFrame([(1, None, None), (2, "abcd", None)], SCHEMA)).collect() == []
    assert variants.spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
