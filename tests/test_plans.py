"""Storage, layered builds, merges, ingest and the model, on the odd and sf0.01 tables."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pytest
import pyarrow.csv as pcsv
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import assert_rows_match
from loanlens import jobs
from loanlens.operators import reports, scoring
from loanlens.plans import layers
from loanlens.plans.storage import TableStore, new_build_id
from loanlens.plans.upsert import CURRENT_TABLE, latest_by_key, merge_batches, upsert
from loanlens.sources.landing import MissingColumnError, conform_raw, ingest, scan_source
from loanlens.sources.schemas import LANDING_TABLES


def _rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def test_resumed_build_equals_uninterrupted_build(spark, odd):
    root = tempfile.mkdtemp(prefix="marts-")
    build = new_build_id()
    partial = layers.build_all_layers(spark, odd, root, build, stop_after="fct_loan_risk_assessment")
    assert {r["mart_name"] for r in partial.collect()} == {
        "fct_loan_application_features", "fct_loan_risk_assessment"}
    store = TableStore(spark, root)
    assert store.published_path("fct_loan_decision_guide") is None
    resumed = {r["mart_name"]: (r["row_count"], r["column_count"])
               for r in layers.build_all_layers(spark, odd, root, build).collect()}
    fresh_root = tempfile.mkdtemp(prefix="marts-")
    fresh = {r["mart_name"]: (r["row_count"], r["column_count"])
             for r in layers.build_all_layers(spark, odd, fresh_root).collect()}
    assert resumed == fresh
    assert resumed["fct_loan_application_features"][1] == 63
    assert resumed["fct_loan_risk_assessment"][1] == 23
    assert resumed["fct_loan_decision_guide"][1] == 36
    apps = scan_source(spark, odd, "application_train")
    keys = apps.groupBy("SK_ID_CURR").count().collect()
    expected_guide = sum(r["count"] ** 2 if r["SK_ID_CURR"] is not None else r["count"] for r in keys)
    assert resumed["fct_loan_decision_guide"][0] == expected_guide
    for mart in layers.MARTS:
        a = TableStore(spark, root).read(mart).drop("fct_created_at")
        b = TableStore(spark, fresh_root).read(mart).drop("fct_created_at")
        assert_rows_match(*_rows(a), *_rows(b), ignore=set(), close=0)


def test_rebuild_each_layer_reports_its_relations(spark, odd):
    root = tempfile.mkdtemp(prefix="marts-")
    staging = {r["relation_name"]: r["column_count"]
               for r in layers.rebuild_layer(spark, odd, root, "staging").collect()}
    assert staging == {"stg_applications": 50, "stg_bureau": 18, "stg_previous_applications": 37,
                       "stg_credit_card_balance": 24}
    inter = {r["relation_name"]: (r["row_count"], r["column_count"])
             for r in layers.rebuild_layer(spark, odd, root, "intermediate").collect()}
    distinct_users = scan_source(spark, odd, "bureau").select("SK_ID_CURR").distinct().count()
    assert inter["int_bureau_aggregated"] == (distinct_users, 23)
    assert inter["int_previous_applications_aggregated"][1] == 31
    assert inter["int_credit_card_aggregated"][1] == 29


def test_publish_views_answer_by_name(spark, odd):
    counts = {r["relation_name"]: r["column_count"] for r in jobs.publish_processing_views(spark, odd).collect()}
    assert counts["int_application_metrics"] == 56 and len(counts) == 10
    by_name = spark.table("int_bureau_aggregated").drop("int_bureau_aggregated_at")
    direct = jobs.bureau_rollup(spark, odd).drop("int_bureau_aggregated_at")
    assert_rows_match(*_rows(by_name), *_rows(direct), ignore=set(), close=0)


def test_upsert_batches_in_order_equal_one_merge(spark, odd):
    apps = scan_source(spark, odd, "application_train")
    days = sorted(r[0] for r in apps.select(F.to_date("_loaded_at")).distinct().collect())
    store = TableStore(spark, tempfile.mkdtemp(prefix="current-"))
    # Apply a few day batches one at a time, one of them twice, then the rest.
    for day in days[:3] + days[2:3]:
        upsert(spark, store, apps.where(F.to_date("_loaded_at") == F.lit(day)))
    upsert(spark, store, apps.where(F.to_date("_loaded_at") > F.lit(days[2])))
    stepwise = store.read(CURRENT_TABLE)
    at_once = merge_batches(None, apps)
    assert_rows_match(*_rows(stepwise), *_rows(at_once), ignore=set(), close=0)
    # One row per non-NULL id, holding that id's latest load.
    latest = apps.where("SK_ID_CURR IS NOT NULL").groupBy("SK_ID_CURR").agg(F.max("_loaded_at").alias("m"))
    check = at_once.join(latest, "SK_ID_CURR").where(F.col("_loaded_at") != F.col("m"))
    assert check.count() == 0
    assert at_once.count() == latest.count()
    assert latest_by_key(apps).count() == latest.count()


def test_ingest_csv_round_trip(spark, odd):
    raw = tempfile.mkdtemp(prefix="raw-")
    for table in LANDING_TABLES:
        data = pq.read_table(os.path.join(odd, f"{table}.parquet"))
        data = data.drop_columns(["_loaded_at"])
        # Lower-case one header to check case-insensitive matching.
        names = [n.lower() if n == "SK_ID_CURR" else n for n in data.column_names]
        pcsv.write_csv(data.rename_columns(names), os.path.join(raw, f"{table}.csv"))
    out = tempfile.mkdtemp(prefix="landing-")
    report = {r["table_name"]: r for r in ingest(spark, raw, out, fmt="csv").collect()}
    for table in LANDING_TABLES:
        assert report[table]["rows_read"] == report[table]["rows_written"]
        original = scan_source(spark, odd, table).drop("_loaded_at")
        # CSV cannot tell an empty string from a missing value; both land as NULL.
        original = original.select(*[
            F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
            for c, t in original.dtypes])
        landed = scan_source(spark, out, table)
        assert landed.where("_loaded_at IS NULL").count() == 0
        assert_rows_match(*_rows(landed.drop("_loaded_at")), *_rows(original), ignore=set(), close=1e-9)
    assert report["application_train"]["columns_written"] == 68
    assert report["credit_card_balance"]["columns_written"] == 24
    # A second run gives the same landing tables.
    again = {r["table_name"]: r["rows_written"] for r in ingest(spark, raw, out, fmt="csv").collect()}
    assert again == {t: report[t]["rows_written"] for t in LANDING_TABLES}


def test_missing_declared_column_fails(spark):
    df = spark.createDataFrame([(1,)], "SK_ID_CURR bigint")
    try:
        conform_raw(df, "bureau")
    except MissingColumnError as err:
        assert "SK_ID_BUREAU" in str(err)
    else:
        raise AssertionError("a missing declared column must fail")


def test_quality_failure_rows_add_up_to_report(spark, odd):
    rows = jobs.quality_failure_rows(spark, odd)
    per_check = {r["check_name"]: r["count"] for r in rows.groupBy("check_name").count().collect()}
    report = {r["check_name"]: r["failures"] for r in jobs.run_quality_tests(spark, odd).collect()}
    assert {k: v for k, v in report.items() if v} == per_check


@pytest.mark.parametrize("tables", ["sf001", "sf01"])
def test_default_model_beats_rule_score_on_held_out_rows(spark, request, tables):
    location = request.getfixturevalue(tables)
    scores = jobs.default_probability_model(spark, location)
    features = jobs.application_features(spark, location)
    assert scores.count() == features.where("user_id IS NOT NULL").count()
    assert scores.where("default_probability IS NULL OR default_probability < 0 "
                        "OR default_probability > 1").count() == 0
    held = (features.where("user_id IS NOT NULL AND target IN (0, 1)")
                    .withColumn("in_training", scoring.in_training(F.col("user_id")))
                    .where("NOT in_training"))
    rule = jobs._risk_assessment(held).select("loan_defaulted", "total_risk_score")
    model = (held.select("user_id", F.col("target").alias("loan_defaulted")).dropDuplicates(["user_id"])
                 .join(scores.dropDuplicates(["user_id"]), "user_id"))
    rule_auc = reports.risk_score_auc(rule).first()["auc"]
    model_auc = reports.risk_score_auc(model, "default_probability").first()["auc"]
    assert model_auc >= rule_auc - 0.02, (model_auc, rule_auc)


def test_approximate_jobs_against_exact_counts(spark, sf001):
    approx = {r["table_name"]: r["approx_applicants"]
              for r in jobs.approx_distinct_applicants_by_source(spark, sf001).collect()}
    for table in LANDING_TABLES:
        exact = scan_source(spark, sf001, table).where("SK_ID_CURR IS NOT NULL") \
            .select("SK_ID_CURR").distinct().count()
        assert abs(approx[table] - exact) <= (0 if exact < 1000 else 0.02 * exact)
    cards = pq.read_table(os.path.join(sf001, "credit_card_balance.parquet"))
    n = cards.num_rows
    counts = pc.value_counts(cards["SK_ID_CURR"]).to_pylist()
    heavy = {r["user_id"]: r["approx_rows"] for r in jobs.approx_heavy_card_applicants(spark, sf001).collect()}
    for c in counts:
        if c["counts"] > 0.01 * n:
            assert abs(heavy[c["values"]] - c["counts"]) <= 0.1 * c["counts"]
        if c["counts"] < 0.005 * n:
            assert c["values"] not in heavy
    quantiles = jobs.approx_feature_quantiles(spark, sf001).collect()
    features = jobs.application_features(spark, sf001).toPandas()
    for r in quantiles:
        values = features[r["feature"]].astype(float).dropna()
        if r["value"] is None:
            assert len(values) == 0
            continue
        below, at_or_below = (values < r["value"]).sum(), (values <= r["value"]).sum()
        target, slack = r["p"] * len(values), 0.01 * len(values)
        assert below - slack <= target <= at_or_below + slack, r


def test_calibration_deciles_cover_the_held_out_rows(spark, sf001):
    deciles = jobs.default_probability_calibration(spark, sf001).collect()
    assert 1 <= len(deciles) <= 10
    assert all(1 <= r["decile"] <= 10 and 0 <= r["default_rate"] <= 1 for r in deciles)
    features = jobs.application_features(spark, sf001).where("user_id IS NOT NULL AND target IN (0, 1)")
    held_rows = (features.withColumn("t", scoring.in_training(F.col("user_id")))
                         .where("NOT t").count())
    assert sum(r["applications"] for r in deciles) == held_rows
    # Higher deciles hold higher predicted probabilities.
    probs = [r["avg_probability"] for r in sorted(deciles, key=lambda r: r["decile"])]
    assert probs == sorted(probs)
