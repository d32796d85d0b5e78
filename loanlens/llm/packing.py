"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents that are too long are cut into pieces; every piece is then placed
whole. Pieces are sorted by length, the longest first, and numbered within
their length. In each step of the sweep all pieces of one length meet the
smallest gaps that hold them: the first pieces by rank take the gaps, the gaps
shrink, and the rest go on to the next larger gaps or open new sequences.

Pieces of one length are interchangeable, and so are sequences with equal
gaps. The sweep therefore runs over runs of equal pieces and gaps. Its size
depends on the sequence length alone, not on the number of documents; Spark
counts and ranks the pieces and puts each one in its place.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from loanlens.llm.storage import stored
from loanlens.llm.words import END, portions, split_words

SEQUENCE_LENGTH = 2048
REMEMBERED_WORDS = 200_000
HELPERS = ("_row", "_block", "_of_block", "_length", "_before", "_within", "_place")
ID_BYTES = 4
# Special tokens hold marks and letters; with a combining mark, only one case of a letter may have a composed form.
CASE_COUNTS = r"<\||[\x{300}-\x{36F}]"
ACCENTED = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
LETTERS = re.compile(f"[a-z{ACCENTED}]+")
MARKS = b"!#$%&()*,./:;?|"


class WordTokenizer:
    """Token ids from a lower-casing tokenizer that splits at white space and between letters and marks.

    Texts are cut at white space, and the ids of the words found are remembered.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[bytes, bytes] = {}
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(letter): as_bytes.pre_tokenize_str(letter)[0][0] for letter in ACCENTED}

    def encode(self, texts: list[str | None], end_id: int) -> list[bytes]:
        """Little-endian 32-bit ids of every text, with ``end_id`` after each."""
        texts = pa.array(texts, pa.string())
        texts = pc.if_else(pc.match_substring_regex(texts, CASE_COUNTS), texts, pc.ascii_lower(texts))
        words, numbers, lengths = split_words(texts)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self.known[END] = end_id.to_bytes(ID_BYTES, "little")
        self.learn([word for word in words if word not in self.known])
        found = pa.array(list(map(self.known.__getitem__, words)), pa.large_binary()).take(pa.array(numbers))
        # The ids of all words lie one after the other; only the ends of the texts are needed.
        _, places, ids = found.buffers()
        ends = np.frombuffer(places, np.int64)[np.append(0, np.cumsum(lengths))].tolist()
        ids = memoryview(ids)
        return [bytes(ids[start:end]) for start, end in zip(ends, ends[1:])]

    def library_ids(self, words: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([word.decode() for word in words], add_special_tokens=False)
        return [np.array(own.ids, dtype="<u4").tobytes() for own in found]

    def learn(self, words: list[bytes]) -> None:
        """Encode new words. Latin letters need no other step than the merges, and marks after them are apart."""
        known, merge, rest = self.known, self.tokenizer.model.tokenize, []
        for word in words:
            stem = word.rstrip(MARKS)
            text = stem.decode().lower()
            if not LETTERS.fullmatch(text):
                rest.append(word)
                continue
            if stem not in known:
                found = merge(text if text.isascii() else text.translate(self.letters))
                known[stem] = b"".join([token.id.to_bytes(ID_BYTES, "little") for token in found])
            marks = word[len(stem):]
            if marks:
                if marks not in known:
                    known[marks] = self.library_ids([marks])[0]
                known[word] = known[stem] + known[marks]
        known.update(zip(rest, self.library_ids(rest)))


@lru_cache(maxsize=1)
def load_tokenizer(tokenizer_file: str) -> WordTokenizer:
    """The tokenizer, loaded once by each Python worker."""
    return WordTokenizer(tokenizer_file)


def tokenize(documents: DataFrame, text: str, tokenizer_file: str, ids: str = "ids", end_id: int = 0) -> DataFrame:
    """Replace the texts by their ids, as little-endian 32-bit integers in the binary column ``ids``.

    ``end_id`` follows each text; a NULL or empty text has only that. All
    other columns are kept.
    """
    others = documents.drop(text, ids, "_text")
    fields = [*others.schema.fields, StructField(ids, BinaryType())]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        for batch in batches:
            for part in portions(batch, "_text"):
                found = pa.array(tokenizer.encode(part["_text"].to_pylist(), end_id), pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[1:], found], [field.name for field in fields])
        tokenizer.known.clear()  # the worker lives on

    return documents.select(F.col(text).alias("_text"), *others.columns).mapInArrow(encode, StructType(fields))


def cut(documents: DataFrame, ids: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece of at most ``length`` tokens, with ``piece``, ``start`` and its own ids."""
    size = length * ID_BYTES
    pieces = F.sequence(F.lit(0), ((F.octet_length(ids) - 1) / size).cast("int"))
    rows = documents.withColumn("piece", F.explode(pieces))
    return (rows.withColumn("start", F.col("piece").cast("long") * length)
            .withColumn(ids, F.substring(F.col(ids), F.col("piece") * size + 1, F.lit(size))))


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go.

    ``counts`` has the number of pieces of every length. Each row of the
    result places a run of them: length, rank of the first (from 0), how many,
    sequence of the first, offset; the following pieces take the following
    sequences at the same offset.
    """
    placed: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # by size: runs (first sequence, how many)
    sizes: list[int] = []
    sequences = 0

    def open_gap(size: int, first: int, many: int) -> None:
        if size and many:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                each = capacity // length
                full, rest = divmod(left, each)
                for slot in range(each):
                    many = full + (slot < rest)
                    if many:
                        placed.append((length, rank, many, sequences, slot * length))
                        rank += many
                open_gap(capacity - each * length, sequences, full)
                sequences += full
                if rest:
                    open_gap(capacity - rest * length, sequences, 1)
                    sequences += 1
                break
            size = sizes[at]
            first, many = gaps[size].pop()
            taken = min(many, left)
            placed.append((length, rank, taken, first, capacity - size))
            rank, left = rank + taken, left - taken
            if taken < many:
                gaps[size].append((first + taken, many - taken))
            if not gaps[size]:
                del gaps[size], sizes[at]
            open_gap(size - length, first, taken)
    return np.array(placed, dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, length: str = "length", capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Every piece with its ``sequence_id`` and ``offset``, in as few sequences as best fit finds.

    ``length`` names a column of whole numbers from 1 to ``capacity``. Repeated
    rows are packed as often as they come, and an empty table gives an empty
    result. All columns are kept but for earlier ones named as the results or in
    ``HELPERS``. The input is stored once, so its rows
    keep their ranks if an executor is lost.
    """
    pieces = pieces.drop("sequence_id", "offset", *HELPERS)
    numbered = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    # The upper bits of the row number are its partition when it was written.
    numbered = numbered.withColumn("_block", F.shiftright("_row", 33))
    by_block = numbered.groupBy("_block", F.col(length).alias("_length")).count()
    counts = {row["_length"]: row["n"] for row in by_block.groupBy("_length").agg(F.sum("count").alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    plan = best_fit(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    keys = plan[:, 0] << 40 | plan[:, 1]  # a length has fewer than 2**40 pieces

    @F.arrow_udf(StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())]))
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = (values.to_numpy(zero_copy_only=False).astype(np.int64) for values in (lengths, ranks))
        run = plan[np.searchsorted(keys, lengths << 40 | ranks, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 3] + ranks - run[:, 1]), pa.array(run[:, 4])],
                                          ["sequence_id", "offset"])

    before = Window.partitionBy("_length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_block.select(F.col("_block").alias("_of_block"), "_length",
                             F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_block", length).orderBy("_row")
    ranked = (numbered.withColumn("_within", F.row_number().over(within) - 1)
              .join(starts, (F.col("_block") == F.col("_of_block")) & (F.col(length) == F.col("_length"))))
    return (ranked.withColumn("_place", place(F.col(length), F.col("_before") + F.col("_within")))
            .select(*pieces.columns, "_place.*"))
