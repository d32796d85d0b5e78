"""Ready-to-run corpus jobs: each takes the session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.chat_examples import expand_replies, learned_text, turns_of
from loanlens.llm.exact_topk import top_k, usable, whole_numbers
from loanlens.llm.language_scores import score_texts
from loanlens.llm.near_duplicates import near_duplicates
from loanlens.llm.packing import cut, pack, tokenize
from loanlens.llm.page_text import extract_pages
from loanlens.llm.piece_encoding import decode_pieces, encode_pieces
from loanlens.llm.quality_classifier import fit_quality_classifier, score_documents
from loanlens.llm.quality_rules import fit_quality_rules, judge_documents
from loanlens.llm.url_filter import UrlRule, judge_urls
from loanlens.llm.urls import host, path
from loanlens.llm.vector_codes import encode_vectors
from loanlens.llm.warc import REVISIT_PROFILE, mark_revisits, read_archives, write_archives
from loanlens.session import run_dir

KEEP_ABOVE = 0.3

URL_RULES = [UrlRule("org/", "allow"), UrlRule("example.org/es/", "block"), UrlRule("example.org/en/1", "block"),
             UrlRule("com/fr/", "allow"), UrlRule("com/de/", "block")]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """The cross-validation fold of a document, from a checksum of its id; -1 without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document judged by fixed base rules, then by the learned decision list."""
    documents = read(spark, folder, "documents")
    rules = fit_quality_rules(documents, read(spark, folder, "labels"))
    judged = judge_documents(documents, rules)
    counts = F.col("_statistics")
    failed = (counts["n_words"] < 10) | (100 * counts["n_repeat_words"] > 20 * counts["n_words"])
    return judged.select(
        "doc_id", *(counts[name].alias(name) for name in
                    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"), (~failed & F.col("_rule").isNull()).alias("kept"),
        F.col("_rule").alias("rejected_by"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """The quality probability of every document, learned without the held-out fifth."""
    documents = read(spark, folder, "documents")
    model = fit_quality_classifier(documents, read(spark, folder, "labels"),
                                   eligible=fold(F.col("doc_id"), 5) != 0)
    scored = score_documents(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= KEEP_ABOVE).cast("int").alias("predicted"))


def piece_encoding(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = read(spark, folder, "documents").select("doc_id", encode_pieces(F.col("text"), model).alias("ids"))
    decoded = encoded.select("doc_id", "ids", decode_pieces(F.col("ids"), model).alias("decoded"))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise documents and pack them into sequences: the place of every piece, with a checksum of its ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut(tokenize(documents.select("doc_id", "text"), "text", tokenizer), "ids").select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"))
    return pack(pieces)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return pack_documents(read(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, by its host's consensus path."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    extracted = extract_pages(pages, host(F.col("url")))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url judged by listed rules and, where none fits, by its host's path templates.

    A page shows the document whose number ends its path, so the document's
    quality label is the page's too.
    """
    pages = read(spark, folder, "pages").select(
        "page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    labels = (read(spark, folder, "labels").where("doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.min("quality").alias("good")))
    number = F.expr("try_cast(nullif(regexp_extract(path, '/([0-9]+)[^/]*/?$', 1), '') AS bigint)")
    labelled = pages.withColumn("_number", number).join(labels, F.col("_number") == F.col("doc_id"), "left")
    judged = judge_urls(labelled.drop("_number", "doc_id"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page written to WARC archives, repeated payloads once, and read back from them."""
    pages = read(spark, folder, "pages").select("page_id", "url", F.encode("html", "UTF-8").alias("html"))
    pages = mark_revisits(pages, "page_id", "html")
    revisit = F.col("refers_to").isNotNull()
    path = f"{run_dir(spark, 'archives')}/pages"
    write_archives(pages.withColumn("html", F.when(~revisit, F.col("html"))), path, {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.format_string("<urn:page:%s>", F.col("page_id").cast("string")),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(revisit, F.format_string("<urn:page:%s>", F.col("refers_to").cast("string"))),
        "X-Payload-Length": F.col("payload_bytes").cast("string"),
    }, "html")
    records = read_archives(spark, path).where("problem IS NULL")
    header = F.col("headers").getItem

    def page(name: str) -> Column:
        return F.expr(f"try_cast(regexp_extract(headers['{name}'], 'page:(-?[0-9]+)', 1) AS bigint)")

    return records.select(
        page("warc-record-id").alias("page_id"), header("x-payload-length").cast("long").alias("payload_bytes"),
        F.replace(header("warc-payload-digest"), F.lit("sha1:"), F.lit("")).alias("payload_digest"),
        header("warc-type").alias("record_type"), page("warc-refers-to").alias("refers_to"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = read(spark, folder, "embeddings").where(usable(F.col("embedding"))).select(
        "vec_id", whole_numbers(F.col("embedding")).alias("embedding"))
    return top_k(vectors, "vec_id", "embedding", F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates, of which the smallest id is kept."""
    found = near_duplicates(read(spark, folder, "documents"), min_percent=85)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document, learned without the held-out seventh."""
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = score_texts(read(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation and of all that its training examples teach, read back from the examples."""
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    reply = learned_text(F.col("text"), F.col("loss_start"), F.col("loss_chars"))
    # Only the example that holds the whole conversation is taken apart.
    read = expand_replies(conversations).select(
        "conv_id", F.struct("example", reply.alias("text")).alias("reply"), F.length("text").alias("chars"),
        F.when(F.col("complete"), turns_of(F.col("text"))).alias("turns"))
    digests = read.groupBy("conv_id").agg(
        F.max(F.when(F.col("turns").isNotNull(), F.size("turns"))).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, "").cast("binary"), 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias("replies"),
        F.sum("chars").alias("formatted_chars"))
    return digests.select(
        "conv_id", "n_turns", "turns_sha256", F.length("replies").cast("long").alias("loss_chars"),
        F.sha2(F.col("replies").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector as a code of four bytes, with its error and that of its label."""
    return encode_vectors(read(spark, folder, "embeddings"))
