"""Quality rules and the quality classifier: statistics, held-out accuracy and odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm import jobs
from loanlens.llm.quality_classifier import fit_discriminant, score_documents
from loanlens.llm.quality_rules import covers, fit_quality_rules, judge_documents, learn_rules
from loanlens.llm.text_statistics import FIELDS, WINDOW, count_repeated_words, describe

DOCUMENT = "doc_id bigint, text string, _label string, score string"


def test_statistics_of_a_text():
    text = "# a  b|\n \none two\none two\n\u00a0é"
    counts = dict(zip(FIELDS, describe(text)))
    assert counts["n_words"] == 8 and counts["word_chars"] == 18
    assert counts["n_symbols"] == 2 and counts["n_dup_lines"] == 1 and counts["n_lines"] == 4
    assert describe(None) == describe("") == (0,) * len(FIELDS)


def test_repeated_words_against_brute_force():
    random.seed(1)
    for _ in range(300):
        words = [random.choice([b"a", b"b", b"c"]) for _ in range(random.randint(0, 40))]
        windows = [tuple(words[i:i + WINDOW]) for i in range(len(words) - WINDOW + 1)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(WINDOW)}
        assert count_repeated_words(words) == len(inside)


def test_rules_cover_bad_rows_only():
    random_ = np.random.default_rng(2)
    values = {"x": random_.random(3000), "y": random_.random(3000)}
    bad = (values["x"] > 0.8) & (values["y"] < 0.5) | (values["y"] > 0.95)
    rules = learn_rules(values, bad)
    found = np.logical_or.reduce([covers(rule, values) for rule in rules])
    assert found[bad].mean() > 0.95 and found[~bad].mean() < 0.02
    assert learn_rules(values, np.zeros(3000, bool)) == []


def test_discriminant_separates_and_survives_missing_classes():
    random_ = np.random.default_rng(3)
    inputs = np.concatenate([random_.normal(0, 3, (500, 3)), random_.normal(1, 0.3, (500, 3))])
    labels = np.repeat([0.0, 1.0], 500)
    model = fit_discriminant(inputs, labels, shrinkage=0.02)
    assert ((model.probability(inputs) > 0.5) == labels).mean() > 0.93
    for rows in (0, 1, 2):
        scores = fit_discriminant(inputs[:rows], labels[:rows]).probability(inputs)
        assert np.isfinite(scores).all()


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Made-up rows: NULLs, empty and very long texts, repeats, and columns named like the operators' own."""
    rows = [(1, None, "x", "y"), (2, "", None, None), (None, "a b c", "x", "y"), (3, "word " * 50_000, "x", "y"),
            (4, "same", "x", "y"), (4, "same", "x", "y")]
    return spark.createDataFrame(rows, DOCUMENT)


def test_odd_documents_are_judged(spark, odd_documents):
    labels = spark.createDataFrame([(1, None, 0), (4, 1, 0), (4, 0, 0)], "doc_id bigint, quality int, toxic int")
    rules = fit_quality_rules(odd_documents, labels)  # no usable label
    judged = judge_documents(odd_documents, rules)
    assert rules == [] and judged.count() == 6 and judged.where("_rule IS NULL").count() == 6
    model = fit_discriminant(np.zeros((0, 8)), np.zeros(0))
    scored = score_documents(odd_documents, model).select("score", "_label")
    assert scored.count() == 6 and {row["score"] for row in scored.collect()} == {0.5}
    assert judge_documents(odd_documents.limit(0), rules).count() == 0


def test_scoring_takes_one_python_worker_per_task(spark, odd_documents):
    """Each step of its own in Python would hold another worker, with its own memory, for every running task."""
    scored = score_documents(odd_documents, fit_discriminant(np.zeros((0, 8)), np.zeros(0)))
    assert scored._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_jobs_on_held_out_labels(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    scored = jobs.quality_classifier(spark, sf001).join(labels, "doc_id").where("held_out")
    wrong = scored.agg(F.avg((F.col("predicted") != F.col("quality")).cast("int"))).first()[0]
    assert wrong < 0.05
    judged = jobs.quality_rules(spark, sf001).join(labels, "doc_id").where("NOT base_failed").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {row["quality"]: row["kept"] for row in judged.collect()}
    assert kept[1] > 0.98 and kept[0] < 0.2
