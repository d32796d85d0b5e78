"""Each job against its reference SQL, on the regular and the odd table sets."""

from __future__ import annotations

import pytest

from helpers import assert_same
from loanlens import jobs
from loanlens.operators.reference import reference_sql

# Job name -> reference SQL name.
CASES = {
    "stage_applications": "stg_applications",
    "stage_bureau": "stg_bureau",
    "stage_previous_applications": "stg_previous_applications",
    "stage_card_balances": "stg_credit_card_balance",
    "application_metrics": "int_application_metrics",
    "bureau_metrics": "int_bureau_metrics",
    "card_metrics": "int_credit_card_metrics",
    "bureau_rollup": "int_bureau_aggregated",
    "previous_application_rollup": "int_previous_applications_aggregated",
    "card_rollup": "int_credit_card_aggregated",
    "application_features": "application_features",
    "high_bureau_debt_applicants": "high_bureau_debt_applicants",
    "check_unique_keys": "check_unique_keys",
    "check_not_null_keys": "check_not_null_keys",
    "check_target_values": "check_target_values",
    "check_bureau_orphans": "check_bureau_orphans",
    "check_positive_amounts": "check_positive_amounts",
    "check_duplicate_applications": "check_duplicate_applications",
    "check_age_range": "check_age_range",
    "check_card_orphans": "check_card_orphans",
    "check_duplicate_card_months": "check_duplicate_card_months",
    "run_quality_tests": "run_quality_tests",
    "quality_failure_rows": "quality_failure_rows",
    "source_freshness": "source_freshness",
    "limit_weighted_utilization": "limit_weighted_utilization",
    "load_batch_ages": "load_batch_ages",
    "credit_share_of_applicant_total": "credit_share_of_applicant_total",
    "rank_previous_applications": "rank_previous_applications",
    "top_bureau_credits_per_applicant": "top_bureau_credits_per_applicant",
    "income_type_credit_ranks": "income_type_credit_ranks",
    "card_utilization_by_month": "card_utilization_by_month",
    "card_dpd_transitions": "card_dpd_transitions",
    "card_utilization_trend": "card_utilization_trend",
    "default_rate_by_score_band": "default_rate_by_score_band",
    "latest_card_month": "latest_card_month",
    "bureau_exposure_rollup": "bureau_exposure_rollup",
    "approval_trend_by_decision_month": "approval_trend_by_decision_month",
    "column_null_profile": "column_null_profile",
    "label_spelling_variants": "label_spelling_variants",
    "applicant_history_coverage": "applicant_history_coverage",
    "approx_distinct_applicants_by_source": "approx_distinct_applicants_by_source",
}


# The moment that the reference SQL judges ages by.
TIMED = {"source_freshness": "2027-01-08 00:00:00", "load_batch_ages": "2027-01-08 00:00:00"}


@pytest.mark.parametrize("job", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference(spark, request, job, tables):
    location = request.getfixturevalue(tables)
    options = {"as_of": TIMED[job]} if job in TIMED else {}
    df = getattr(jobs, job)(spark, location, **options)
    assert_same(df, location, reference_sql(CASES[job]))
