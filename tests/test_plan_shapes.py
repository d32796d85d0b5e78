"""Physical-plan properties: no Cartesian products, no Python evaluation,
pruned distinct counts in the marts, and results independent of partitioning."""

from __future__ import annotations

import pytest

from helpers import AUDIT_COLUMNS, assert_rows_match
from loanlens import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "PythonUDF")

PLANNED_JOBS = (
    "stage_applications", "application_metrics", "bureau_rollup", "previous_application_rollup",
    "card_rollup", "application_features", "decision_tiers", "wellness_and_limits",
    "primary_recommendation", "secondary_recommendation", "high_bureau_debt_applicants",
    "check_unique_keys", "check_not_null_keys", "check_target_values", "check_bureau_orphans",
    "check_duplicate_applications", "check_card_orphans", "check_duplicate_card_months",
    "run_quality_tests", "source_freshness", "limit_weighted_utilization", "load_batch_ages",
    "credit_share_of_applicant_total", "rank_previous_applications",
    "top_bureau_credits_per_applicant", "income_type_credit_ranks", "exposure_by_risk_level",
    "card_dpd_transitions", "latest_card_month", "bureau_exposure_rollup",
    "column_null_profile", "label_spelling_variants", "applicant_history_coverage",
    "risk_score_auc", "risk_level_cutoff_sweep", "risk_flag_prevalence",
    "approx_feature_quantiles", "approx_heavy_card_applicants", "feature_drift_by_load_week",
    "card_utilization_trend", "risk_assessment_by_segment", "risk_mix_by_load_day",
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLANNED_JOBS)
def test_no_cartesian_product_or_python(spark, sf0001, job):
    plan = _plan(getattr(jobs, job)(spark, sf0001))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_feature_mart_reads_only_what_it_needs(spark, sf0001):
    plan = _plan(jobs.application_features(spark, sf0001))
    assert "Expand" not in plan, "unused distinct counts should be pruned"
    # Only the bureau rollup feeds the debt report; the other joins disappear.
    debt = _plan(jobs.high_bureau_debt_applicants(spark, sf0001))
    assert "credit_card_balance" not in debt and "previous_application" not in debt


def test_results_do_not_depend_on_partitioning(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = jobs.assessed(spark, odd)
        rows_one = [tuple(r) for r in one.collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = jobs.assessed(spark, odd)
        rows_many = [tuple(r) for r in many.collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_rows_match(one.columns, rows_one, many.columns, rows_many, ignore=AUDIT_COLUMNS, close=1e-9)
