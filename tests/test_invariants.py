"""Mart invariants on the odd table set (NULL keys, repeated rows and keys)."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanlens import jobs
from loanlens.operators.risk import SCORED_FLAGS, risk_assessment
from loanlens.sources.landing import scan_source


def test_one_mart_row_per_application_row(spark, odd):
    apps = scan_source(spark, odd, "application_train").count()
    features = jobs.application_features(spark, odd)
    assert features.count() == apps
    assert risk_assessment(features).count() == apps


def test_score_is_the_sum_of_the_twelve_scored_flags(spark, odd):
    risk = risk_assessment(jobs.application_features(spark, odd))
    total = sum((F.col(f) for f in SCORED_FLAGS), F.lit(0))
    level = (F.when(F.col("total_risk_score") >= 5, "high")
              .when(F.col("total_risk_score") >= 2, "medium").otherwise("low"))
    bad = risk.where((F.col("total_risk_score") != total) | (F.col("risk_level") != level)
                     | (F.col("total_risk_score") > 12) | (F.col("total_risk_score") < 0))
    assert bad.count() == 0
    # The insurance flag is reported but never scored.
    with_insurance = risk.where(F.col("excessive_insurance") == 1)
    assert with_insurance.count() > 0
    assert with_insurance.where(F.col("total_risk_score") != total).count() == 0


def test_history_defaults_and_no_fan_out(spark, odd):
    features = jobs.application_features(spark, odd)
    from loanlens.operators.features import HISTORY_FEATURES
    history = [out for out, _ in HISTORY_FEATURES]
    assert features.where(" OR ".join(f"`{c}` IS NULL" for c in history)).count() == 0
    apps = scan_source(spark, odd, "application_train")
    per_key = apps.groupBy("SK_ID_CURR").count().withColumnRenamed("count", "n")
    feature_keys = features.groupBy("user_id").count().withColumnRenamed("count", "m")
    mismatch = per_key.join(feature_keys, per_key["SK_ID_CURR"].eqNullSafe(feature_keys["user_id"]),
                            "full_outer").where("n IS NULL OR m IS NULL OR n <> m")
    assert mismatch.count() == 0
