"""Every removing stage of the corpus pipeline keeps the columns and the clean documents it is given."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loanlens.llm.labels import labelled_sample


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: good ones of many words, bad ones of one repeated word."""
    generator, folder = random.Random(1), tmp_path_factory.mktemp("corpus")
    rows = [(at, " ".join(f"w{generator.randrange(900)}" for _ in range(200)) if at % 4 else "spam # " * 90, at) for at in range(200)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, _rule bigint")
    documents.write.parquet(str(folder / "documents.parquet"))
    documents.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("quality")).write.parquet(
        str(folder / "labels.parquet"))
    return str(folder)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_columns_survive(spark, folder, stage):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(900, None, 900), (901, "", 901), (902, "", 902)], documents.schema)
    given = documents.union(odd).union(odd.limit(1)).select(
        "*", *(F.col("_rule").alias(name) for name in ("_statistics", "_score", "score", "document", "copy")))
    kept = stage(spark, given, folder)
    assert kept.columns == given.columns
    rows = kept.collect()
    assert all(row[name] == row["doc_id"] for row in rows for name in given.columns if name not in ("doc_id", "text"))
    assert {at for at in range(200) if at % 4} <= {row["doc_id"] for row in rows}
    assert stage(spark, given.limit(0), folder).count() == 0


def test_sample_of_labels(spark):
    """All labels if they are few enough, else about as many as wanted."""
    labels = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    assert labelled_sample(labels.select("doc_id"), labels, "doc_id", "quality", 10 ** 6).count() == 2000
    assert 0 < labelled_sample(labels.select("doc_id"), labels, "doc_id", "quality", 100).count() < 300
