"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Each distinct text has a signature of 40 slots of 16 bits, cut into 8 chunks of
5 slots. Two signatures that differ in fewer than 16 slots have a chunk that
differs in one slot at most (pigeonhole), so texts are indexed by every chunk
with each one of its slots left out: all pairs under that distance meet in an
index entry. Texts of a similarity of 0.8 differ in 8 slots on average; of those
that differ in 16 or more, most meet too, so a pair at 0.8 is missed with a
probability of about 2e-5 and one at 0.85 with 5e-7. A limit far below 0.8 would
need another index.

The texts that share entries with one smallest text form a group. Each group
is compared on the full shingle sets, in blocks of bounded size, and reports
only as many links as connect it, never all pairs. Copies of one text are a
single text throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.components import connected_components
from loanlens.llm.shingles import forget_words, shingle_set, signature, words
from loanlens.llm.storage import stored

CHUNKS, CHUNK_SLOTS = 8, 5
MIN_PERCENT = 85
BLOCK_TEXTS = 256
COLUMNS_AT_ONCE = 8192
TEXTS_AT_ONCE = 500


def index_entries(slots: np.ndarray) -> np.ndarray:
    """The 40 index entries of a signature: each chunk with one of its slots left out."""
    chunks = slots.astype(np.uint64).reshape(CHUNKS, CHUNK_SLOTS)
    entries = np.empty((CHUNKS, CHUNK_SLOTS), np.uint64)
    for left_out in range(CHUNK_SLOTS):
        joined = np.zeros(CHUNKS, np.uint64)
        for slot in range(CHUNK_SLOTS):
            if slot != left_out:
                joined = joined << np.uint64(16) | chunks[:, slot]
        # Equal slots at another place are another entry.
        place = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_SLOTS) + np.uint64(left_out + 1)
        entries[:, left_out] = (joined ^ place * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    return entries.ravel().view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: digest of its words, number of shingles, index entries."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            digests, sizes, entries = [], [], []
            for text in part["text"]:
                tokens = words(text.as_py())
                shingles = shingle_set(tokens)
                digests.append(hashlib.blake2b(b" ".join(tokens), digest_size=16).digest())
                sizes.append(len(shingles))
                entries.append(index_entries(signature(shingles)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["copy"], pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array([None if e is None else e.tobytes() for e in entries], pa.binary())],
                ["doc_id", "copy", "digest", "n_shingles", "entries"])
    forget_words()


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = np.frombuffer(b"".join(batch["entries"].to_pylist()), np.int64)
        nodes = np.repeat(batch["node"].to_numpy(), CHUNKS * CHUNK_SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array(entries), pa.array(nodes)], ["entry", "node"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            sets = [shingle_set(words(text.as_py())).tobytes() for text in part["text"]]
            yield pa.RecordBatch.from_arrays([part["node"], pa.array(sets, pa.binary())], ["node", "shingles"])
    forget_words()


def linked(sets: list[np.ndarray], min_percent: int = MIN_PERCENT) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of at least ``min_percent`` per cent."""
    sizes = np.array([len(shingles) for shingles in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, columns, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[columns] > 1
    owners, columns = owners[shared], np.unique(columns[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)  # counts below 2**24 are exact
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS_AT_ONCE):
        inside = slice(*np.searchsorted(columns, (first, first + COLUMNS_AT_ONCE)))
        members = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        members[owners[inside], columns[inside] - first] = 1
        common += members @ members.T
    np.fill_diagonal(common, sizes)
    both = common.astype(np.int64)
    return 100 * both >= min_percent * (sizes[:, None] + sizes[None, :] - both)


def spanning_links(nodes: np.ndarray, links: np.ndarray) -> np.ndarray:
    """A link from every node to the smallest node that it is connected with, if that is another."""
    labels = nodes.copy()
    while True:
        lower = np.where(links, labels[None, :], labels[:, None]).min(axis=1)
        if (lower == labels).all():
            return np.stack([nodes, labels], axis=1)[nodes != labels]
        labels = lower


def _compare(group: pa.Table, min_percent: int) -> pa.Table:
    nodes = group["node"].to_numpy()
    sets = [np.frombuffer(shingles, np.uint64) for shingles in group["shingles"].to_pylist()]
    found = spanning_links(nodes, linked(sets, min_percent))
    return pa.table({"a": pa.array(found[:, 0], pa.int64()), "b": pa.array(found[:, 1], pa.int64())})


def group_links(texts: DataFrame, documents: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Links that connect all distinct texts whose sets are similar enough."""
    entries = texts.where("n_shingles > 0").select("node", "entries").mapInArrow(_entries, "entry long, node long")
    centres = entries.groupBy("entry").agg(F.min("node").alias("centre"), F.max("node").alias("_last"))
    members = (entries.join(centres.where("centre != _last").drop("_last"), "entry")
               .select("centre", "node").distinct())
    members = stored(members, "members")
    wanted = members.select("node").distinct().join(texts.select("node", "first_id", "first_copy"), "node")
    # Text and id together are those of one row, or of repeats of it.
    rows = documents.select(F.col("doc_id").alias("first_id"), F.md5(F.col("text").cast("binary")).alias("first_copy"),
                            "text")
    same = rows["first_id"].eqNullSafe(wanted["first_id"]) & (rows["first_copy"] == wanted["first_copy"])
    sets = stored(rows.join(wanted, same).select("node", "text").mapInArrow(_sets, "node long, shingles binary"), "sets")
    # Groups that are too large for a task are cut into blocks, and every two blocks meet.
    blocks = members.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (members.join(blocks, "centre").withColumn("block", block).withColumn("other", other)
             .select("node", "centre", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    # With several blocks, each meets itself as part of its meetings with others.
    return dealt.join(sets, "node").groupBy("centre", "low", "high").applyInArrow(
        lambda group: _compare(group, min_percent), "a long, b long")


def near_duplicates(documents: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Every document with ``n_shingles`` and its ``component_id``.

    ``documents`` needs ``doc_id`` and ``text``. Documents are linked if their
    sets of five-word shingles have a Jaccard similarity of at least
    ``min_percent`` per cent, and ``component_id`` is the smallest id that a
    chain of links reaches. ``copy`` is the MD5 of the text, NULL without one, and ``component_copy``
    that of the document to keep, as ids may repeat. Documents without words
    are linked with nothing. Repeated rows are returned as often as they come;
    documents without an id keep a NULL id and take part in links.
    """
    documents = documents.select("doc_id", "text")
    copies = documents.withColumn("copy", F.md5(F.col("text").cast("binary")))
    described = stored(copies.mapInArrow(
        _describe, "doc_id long, copy string, digest binary, n_shingles long, entries binary"), "described")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "copy", "n_shingles", "entries")).alias("first")
    texts = described.where("n_shingles > 0").groupBy("digest").agg(first).select(
        "digest", F.col("first.doc_id").alias("first_id"), F.col("first.copy").alias("first_copy"),
        "first.n_shingles", "first.entries").withColumn("node", F.monotonically_increasing_id())
    texts = stored(texts, "texts")
    components = connected_components(group_links(texts, documents, min_percent))
    named = texts.join(components, "node", "left").select(
        "digest", "first_id", "first_copy", F.coalesce("component", "node").alias("component"))
    order = F.struct(F.col("first_id").isNull(), "first_id", "first_copy")
    smallest = named.groupBy("component").agg(F.min(order).alias("kept"))
    named = named.join(smallest, "component").select("digest", "kept")
    alone = F.col("kept").isNull()
    return described.join(named, "digest", "left").select(
        "doc_id", "copy", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("kept.first_id")).alias("component_id"),
        F.when(alone, F.col("copy")).otherwise(F.col("kept.first_copy")).alias("component_copy"))


def drop_near_duplicates(documents: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns.

    Of rows that repeat both id and text one stays; documents without words stay.
    """
    no_id = F.lit(-2 ** 63)  # equal keys need a value
    keys = [F.coalesce("doc_id", no_id).alias("__kept_id"), F.coalesce("copy", F.lit("")).alias("__kept_copy")]
    kept = near_duplicates(documents, min_percent).where(
        F.col("doc_id").eqNullSafe(F.col("component_id")) & F.col("copy").eqNullSafe(F.col("component_copy")))
    keyed = documents.withColumns({"__kept_id": F.coalesce("doc_id", no_id),
                                   "__kept_copy": F.coalesce(F.md5(F.col("text").cast("binary")), F.lit(""))})
    return (keyed.join(kept.select(*keys), ["__kept_id", "__kept_copy"], "left_semi")
            .dropDuplicates(["__kept_id", "__kept_copy"]).select(*documents.columns))
