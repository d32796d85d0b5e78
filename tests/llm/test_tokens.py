"""Exact encoding, packing and language-model scores."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm.language_scores import LanguageModel, _scored, fit_language_model, score_texts
from loanlens.llm.packing import WordTokenizer, best_fit, cut, load_tokenizer, pack, tokenize
from loanlens.llm.piece_encoding import PieceModel, decode_pieces, encode_pieces
from loanlens.llm.recurrent_model import WORDS, Trainer, Weights, score

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORD_TOKENS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _odd_texts(parts: list[str], many: int) -> list[str]:
    random.seed(many)
    return ["".join(random.choice(parts) for _ in range(random.randint(0, 50))) for _ in range(many)]


def test_pieces_equal_the_library():
    library, model = sentencepiece.SentencePieceProcessor(model_file=PIECES), PieceModel(PIECES)
    parts = [*"²   \n\tabcdeé🎉thTHE▁1209_.,'\x00日ß", "tion", " the", "<s>", "    "]
    for text in [*_odd_texts(parts, 2000), " " * 70, "a" * 5000, ""]:
        ids = np.frombuffer(model.encode(text), np.int32).tolist()
        assert ids == library.encode(text) and model.decode(ids) == library.decode(ids), text


def test_piece_columns(spark):
    rows = [(1, None), (2, ""), (3, "Hello  world\n"), (3, "Hello  world\n")]
    texts = spark.createDataFrame(rows, "ids bigint, text string").withColumn("t", encode_pieces(F.col("text"), PIECES))
    found = texts.withColumn("back", decode_pieces(F.col("t"), PIECES)).collect()
    assert [row["back"] for row in found] == ["", "", "Hello  world\n", "Hello  world\n"]
    assert [len(row["t"]) for row in found[:2]] == [0, 0]


def test_word_tokens_equal_the_library():
    library, model = Tokenizer.from_file(WORD_TOKENS), WordTokenizer(WORD_TOKENS)
    parts = [*"  \n\tabcdeé🎉thTHE1209.,'ÉΣσ²…!*$%&#|<>", "<|endoftext|>", "'s", "'LL", "<|ENDOFTEXT|>", "\u00a0", "İ"]
    texts = _odd_texts(parts, 2000)
    for text, ids in zip(texts, model.encode(texts, 0)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids + [0], text


def test_composed_letters_keep_their_case_rules():
    library, model = Tokenizer.from_file(WORD_TOKENS), WordTokenizer(WORD_TOKENS)
    texts = ["J\u030c J", "see H\u0331. And T\u0308", "A\u030angstr", "É! Ça"]  # only small j, h and t have composed forms
    for text, ids in zip(texts, model.encode(texts, 0)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids + [0], text


def test_repeated_texts_are_tokenised_by_distinct_words():
    class Counted(dict):
        looked_up = 0

        def __getitem__(self, word):
            self.looked_up += 1
            return super().__getitem__(word)

    model = WordTokenizer(WORD_TOKENS)
    model.known = Counted()
    assert len(set(model.encode(["some words, some more words."] * 1000, 0))) == 1
    assert model.known.looked_up < 100


def test_workers_forget_words_after_a_task(spark):
    """Workers live on and run other steps, which need the memory."""
    texts = spark.range(0, 4000, 1, 4).select(F.concat(F.lit("word"), F.col("id").cast("string")).alias("text"))
    assert tokenize(texts, "text", WORD_TOKENS).where("length(ids) > 4").count() == 4000

    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"words": [len(load_tokenizer(WORD_TOKENS).known)]})

    found = spark.range(0, 4, 1, 4).mapInArrow(remembered, "words long").collect()
    assert [row["words"] for row in found] == [0] * 4


def test_best_fit_places_every_piece_once():
    random.seed(6)
    for capacity in (1, 10, 2048):
        counts = Counter(random.randint(1, capacity) for _ in range(3000))
        used: dict[int, list[tuple[int, int]]] = {}
        ranks: dict[int, list[int]] = {}
        for length, rank, many, first, offset in best_fit(counts, capacity).tolist():
            ranks.setdefault(length, []).extend(range(rank, rank + many))
            for sequence in range(first, first + many):
                used.setdefault(sequence, []).append((offset, length))
        assert {length: sorted(r) for length, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
        for places in used.values():
            ends = [0]
            for offset, length in sorted(places):
                assert offset == ends[-1]
                ends.append(offset + length)
            assert ends[-1] <= capacity
        tokens = sum(length * many for length, many in counts.items())
        assert len(used) <= 1.02 * math.ceil(tokens / capacity) + 1


def test_packed_rows(spark):
    texts = [None, "", "word " * 5000, "same text", "same text"] + ["a few words here"] * 40
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumns(
        {"extra": F.lit(1), "offset": F.lit("own"), "_text": F.lit("own"), "_row": F.lit("own")})
    pieces = cut(tokenize(documents, "text", WORD_TOKENS), "ids", 64)
    pieces = pieces.withColumn("length", (F.octet_length("ids") / 4).cast("long"))
    rows = pack(pieces, capacity=64).collect()
    assert {row["doc_id"] for row in rows} == set(range(len(texts)))
    assert sum(row["length"] for row in rows if row["doc_id"] == 2) == 5001
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0) and row["extra"] == 1
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 64 and len(ends) == math.ceil(sum(ends.values()) / 64)
    assert pack(pieces.limit(0), capacity=64).count() == 0
    with pytest.raises(ValueError):
        pack(pieces, capacity=8)


def test_gradients_and_whole_text_scores():
    random_ = np.random.default_rng(7)
    counts = random_.integers(1, 50, WORDS + 1)
    weights = Weights.initial(counts)
    lengths = random_.integers(1, 90, 40)
    words = random_.integers(0, WORDS + 1, lengths.sum())
    together = score(weights, words, lengths)
    ends = np.cumsum(lengths)
    alone = [score(weights, words[end - n:end], np.array([n]))[0] for end, n in zip(ends, lengths)]
    assert np.allclose(together, alone, rtol=1e-4)
    every = np.arange(WORDS + 1)  # the first word's probabilities add up to one
    assert np.isclose(np.exp(score(weights, every, np.ones(WORDS + 1, int))).sum(), 1, atol=1e-3)
    pattern = np.tile(np.arange(20), 3000)
    trainer = Trainer(weights.from_flat(weights.flat()))
    trainer.train(pattern, np.array([len(pattern)]))
    test = np.tile(np.arange(20), 10)
    assert score(trainer.weights, test, np.array([200]))[0] > score(weights, test, np.array([200]))[0] + 200


def test_model_names_the_words_of_its_texts(spark):
    texts = [(i, " ".join(f"word{(i * 50 + k) % 3000}" for k in range(100))) for i in range(60)]  # made-up words
    model, _ = fit_language_model(spark.createDataFrame(texts, "doc_id bigint, text string"))
    assert model.weights.named == 3001 and model.other_total == 0  # all words and the end of a text


def test_repeated_texts_are_scored_by_distinct_words():
    class Counted(dict):
        looked_up = 0

        def get(self, word, other):
            self.looked_up += 1
            return super().get(word, other)

    counts = np.array([3, 2, 1])
    model = LanguageModel(Counted({b"": 0, b"the": 1, b"cat": 2}), counts, 6, 3, Weights.initial(np.append(counts, 0)))
    batch = pa.RecordBatch.from_pydict({"doc_id": range(500), "row": range(500), "text": ["The cat saw the dog"] * 500})
    rows = pa.Table.from_batches(_scored(model, iter([batch]))).to_pylist()
    assert sum(row["times"] or 0 for row in rows) == 1000 and sum(row["known"] or 0 for row in rows) == 2000
    assert model.frequent.looked_up < 100


def test_scores_of_odd_documents(spark):
    texts = {1: None, 2: "", 3: "the cat " * 300, 4: "the dog the", 5: "the unseen", 6: "\u00a0 The"}
    rows = [*texts.items(), (4, texts[4])]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("row", F.lit("x"))
    found = score_texts(documents, F.col("doc_id") != 5).collect()
    learned = Counter(w for i, t in rows if i != 5 for w in [*(t or "").encode().lower().split(), b""])
    total, distinct = sum(learned.values()), len(learned)
    assert sorted(row["doc_id"] for row in found) == [1, 2, 3, 4, 4, 5, 6]
    for row in found:
        words = [*(texts[row["doc_id"]] or "").encode().lower().split(), b""]
        assert row["n_tokens"] == len(words) and row["train_tokens"] == total
        assert row["n_known"] == sum(word in learned for word in words)
        base = sum(math.log10((learned[word] + 1) / (total + distinct + 1)) for word in words)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and row["score"] < 0
    assert score_texts(documents.limit(0), F.lit(True)).count() == 0
    assert score_texts(documents, F.lit(False)).count() == 7
