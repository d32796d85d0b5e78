"""Prepare a training corpus: from raw documents to packed token sequences.

Every stage reads what the stage before kept, from a table in the folder that
all executors share. The first three stages remove documents and return the
columns of ``documents``; the last one returns the place of every piece of text
in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm import jobs
from loanlens.llm.near_duplicates import drop_near_duplicates
from loanlens.llm.quality_classifier import fit_quality_classifier, score_documents
from loanlens.llm.quality_rules import fit_quality_rules, judge_documents
from loanlens.llm.storage import stored


def _carried(docs: DataFrame) -> DataFrame:
    """The texts, with all columns of ``docs`` packed into one, so that none can clash with columns added later."""
    return docs.select("text", F.struct("*").alias("document"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a learned rule picks out as low quality.

    NULL and empty texts are judged by their zero counts. Repeated rows are
    judged alike. All columns stay as they are, whatever their names. Without
    labels there are no rules and every document stays; an empty table stays empty.
    """
    rules = fit_quality_rules(docs, jobs.read(spark, sf_dir, "labels"))
    return judge_documents(_carried(docs), rules).where("_rule IS NULL").select("document.*")


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are unlikely to be of good quality.

    The rules have removed most low-quality documents by now, so the model
    learns from all documents, as it does outside the pipeline. NULL and empty
    texts are scored by their zero counts, repeated rows alike. All columns stay
    as they are, whatever their names; an empty table stays empty.
    """
    model = fit_quality_classifier(jobs.read(spark, sf_dir, "documents"), jobs.read(spark, sf_dir, "labels"))
    return score_documents(_carried(docs), model).where(F.col("score") >= jobs.KEEP_ABOVE).select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Documents without words stay. Of rows that repeat both id and text one
    stays. All columns stay as they are; an empty table stays empty.
    """
    return drop_near_duplicates(docs, min_percent=80)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 2,048 tokens.

    A NULL or empty text is a piece of one token, its end. Repeated rows are
    packed as often as they come; an empty table gives no pieces.
    """
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again by the next."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
