"""Lasting stores, continued merges, odd input text and missing columns."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanlens import jobs
from loanlens.__main__ import main
from loanlens.operators.reports import auc_from_counts
from loanlens.operators.staging import NUMBER_TEXT
from loanlens.plans.storage import TableStore
from loanlens.sources.landing import MissingColumnError, scan_source
from loanlens.streaming.runner import version_id


def _fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-")


def test_a_second_run_replaces_the_marts(spark, sf0001):
    root = _fresh("marts")
    for _ in range(2):
        jobs.risk_assessment(spark, sf0001, root=root).collect()
    store = TableStore(spark, root)
    versions = list(store.published_versions("fct_loan_risk_assessment").values())
    assert store.published_path("fct_loan_risk_assessment") == versions[-1]
    assert store.superseded("fct_loan_risk_assessment") == versions[:1]


def test_merges_continue_from_their_root(spark, sf0001):
    first, second, root = _fresh("landing"), _fresh("landing"), _fresh("current")
    rows = pq.read_table(os.path.join(sf0001, "application_train.parquet"))
    pq.write_table(rows.slice(0, 30), os.path.join(first, "application_train.parquet"))
    pq.write_table(rows.slice(30), os.path.join(second, "application_train.parquet"))
    jobs.upsert_applications_by_load(spark, first, root=root).collect()
    merged = jobs.upsert_applications_by_load(spark, second, root=root)
    whole = jobs.upsert_applications_by_load(spark, sf0001)
    assert merged.exceptAll(whole).count() == whole.exceptAll(merged).count() == 0


def test_number_text(spark):
    texts = {"0.5": 0.5, " 1e-3 ": 0.001, ".5": 0.5, "-2.": -2.0, "0.5d": None, "0.5f": None, "Infinity": None,
             "0,5": None, "": None, "n/a": None, None: None}
    frame = spark.createDataFrame([(t,) for t in texts], "t string").selectExpr("t", f"{NUMBER_TEXT.format(c='t')} AS x")
    assert {r["t"]: r["x"] for r in frame.collect()} == texts
    assert frame.sparkSession.sql(f"SELECT isnan({NUMBER_TEXT.format(c=chr(39) + 'NaN' + chr(39))})").first()[0]


def test_a_missing_declared_column_fails_early(spark, sf0001):
    folder = _fresh("landing")
    rows = pq.read_table(os.path.join(sf0001, "bureau.parquet")).drop_columns(["AMT_CREDIT_SUM"])
    pq.write_table(rows, os.path.join(folder, "bureau.parquet"))
    with pytest.raises(MissingColumnError, match="AMT_CREDIT_SUM"):
        scan_source(spark, folder, "bureau")


def test_ages_are_judged_now_by_default(spark, sf0001):
    now = jobs.source_freshness(spark, sf0001).withColumn("now", F.unix_timestamp(F.current_timestamp()))
    for row in now.withColumn("loaded", F.unix_timestamp("max_loaded_at")).collect():
        assert abs(row["now"] - row["loaded"] - row["age_seconds"]) < 60


def test_command_line_options(spark, sf0001):
    landed, out = _fresh("landed"), os.path.join(_fresh("out"), "report")
    assert main(["ingest_landing_tables", "--landing", sf0001, "--root", landed]) == 0
    assert main(["rebuild_one_layer", "--landing", landed, "--layer", "staging", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 4
    assert main(["source_freshness", "--landing", landed, "--as-of", "2027-01-08 00:00:00"]) == 0
    assert main(["run_quality_tests", "--landing", landed, "--checks", "valid_age,positive_amounts"]) == 0
    with pytest.raises(SystemExit):
        main(["bureau_rollup", "--landing", landed, "--layer", "staging"])


def test_auc_of_very_large_counts(spark):
    many = 70_000_000_000
    counts = spark.createDataFrame([(1, many, many * 10, 0), (2, many, many, many * 10)],
                                   "score int, pos bigint, neg bigint, neg_below bigint")
    row = auc_from_counts(counts).first()
    assert row["positives"] == 2 * many and row["auc"] == pytest.approx((5 + 10 + 0.5) / 22)


def test_marker_reads_stay_flat_over_many_batches(spark, monkeypatch):
    """However many micro-batches were published, a read opens the newest snapshot's marker and those after it."""
    store = TableStore(spark, _fresh("stream"))
    monkeypatch.setattr(type(spark.range(1).write), "parquet", lambda self, *_: None)  # only markers matter here
    for batch in range(220):
        store.write(spark.range(1), "state", version_id(batch))
        if batch % 50 == 49:
            store.write(spark.range(1), "snapshot", version_id(batch))
    opened: list[int] = []
    original = store._files.read_texts

    def counted(*args):
        texts = original(*args)
        opened.append(len(texts))
        return texts

    monkeypatch.setattr(store._files, "read_texts", counted)
    since = store.newest_build("snapshot")
    assert since == version_id(199) and len(store.published_versions("state", after=since)) == 20
    assert sum(opened) == 21


@pytest.mark.parametrize("values", [0, 1, 999, 1001, 50_000])
def test_distinct_applicants_are_exact_for_small_tables(spark, values):
    from loanlens.operators.reports import approx_distinct_applicants
    rows = spark.range(values * 2).selectExpr(f"id % {max(values, 1)} AS SK_ID_CURR")
    assert approx_distinct_applicants({"t": rows}).first()["approx_applicants"] == values


def test_distinct_applicants_of_a_large_table(spark):
    from loanlens.operators.reports import approx_distinct_applicants
    found = approx_distinct_applicants({"t": spark.range(1_000_000).withColumnRenamed("id", "SK_ID_CURR")}).first()
    assert found["approx_applicants"] == pytest.approx(1_000_000, rel=0.02)


def test_card_movements_worked_by_hand(spark):
    """Repeats, two versions of a month, a gap and an unknown bucket (made-up rows)."""
    from loanlens.operators.reports import card_dpd_transitions
    rows = [(1, -3, 0, 5.0), (1, -3, 0, 5.0), (1, -2, 10, 1.0), (1, -2, 40, 2.0), (1, -1, None, 1.0),
            (2, -5, 95, 1.0), (2, -3, 0, 1.0), (None, -3, 0, 1.0), (None, -2, 0, 1.0), (3, None, 0, 1.0)]
    cards = spark.createDataFrame(rows, "SK_ID_PREV bigint, MONTHS_BALANCE bigint, SK_DPD bigint, x double")
    found = {(r["from_bucket"], r["to_bucket"]): r["transitions"] for r in card_dpd_transitions(cards).collect()}
    assert found == {("current", "dpd_1_30"): 1, ("current", "dpd_31_60"): 1, ("dpd_1_30", "unknown"): 1,
                     ("dpd_31_60", "unknown"): 1}
