"""Five hand-worked applicants through the whole chain, on rows the test builds.

The applicants are made up for the test; their expected values were worked
out by hand from the lending rules.
"""

from __future__ import annotations

import datetime as dt

import pytest

from loanlens.operators.decisions import assess, decision_guide
from loanlens.operators.risk import RISK_FLAGS, risk_assessment
from loanlens.plans.layers import processing_relations
from loanlens.policy import PRIMARY_TEXTS, SECONDARY_TEXTS
from loanlens.sources.schemas import landing_columns, landing_schema

LOADED = dt.datetime(2026, 12, 1)


def _rows(table: str, rows: list[dict]) -> list[tuple]:
    cols = landing_columns(table)
    return [tuple({**{"_loaded_at": LOADED}, **r}.get(c) for c in cols) for r in rows]


def _frame(spark, table, rows):
    return spark.createDataFrame(_rows(table, rows), landing_schema(table))


APPS = [
    dict(SK_ID_CURR=1, TARGET=0, AMT_INCOME_TOTAL=100000.0, AMT_CREDIT=200000.0, AMT_ANNUITY=2000.0,
         DAYS_BIRTH=-14610),
    dict(SK_ID_CURR=2, TARGET=0, AMT_INCOME_TOTAL=240000.0, AMT_CREDIT=720000.0, AMT_ANNUITY=4000.0,
         DAYS_BIRTH=-21915, EXT_SOURCE_1="0.5", EXT_SOURCE_2="0.75", EXT_SOURCE_3="1.0"),
    dict(SK_ID_CURR=3, TARGET=1, AMT_INCOME_TOTAL=40000.0, AMT_CREDIT=480000.0, AMT_ANNUITY=2000.0,
         DAYS_BIRTH=-9131, EXT_SOURCE_2="0.1", EXT_SOURCE_3="0.9"),
    dict(SK_ID_CURR=4, TARGET=0, AMT_INCOME_TOTAL=150000.0, AMT_CREDIT=1500000.0, AMT_ANNUITY=5000.0,
         DAYS_BIRTH=-9132, EXT_SOURCE_1="0.4"),
    dict(SK_ID_CURR=5, TARGET=1, AMT_INCOME_TOTAL=None, AMT_CREDIT=100000.0, AMT_ANNUITY=1000.0,
         DAYS_BIRTH=-14610, EXT_SOURCE_1="0.35", EXT_SOURCE_2="n/a", EXT_SOURCE_3="0.9"),
]


def _bureau():
    rows, k = [], 100
    for user, n, extra in [(2, 4, dict(AMT_CREDIT_SUM_DEBT=250.0)),
                           (3, 6, dict(AMT_CREDIT_SUM_DEBT=900.0, AMT_CREDIT_SUM_OVERDUE=10.0,
                                       AMT_CREDIT_MAX_OVERDUE=50.0, CNT_CREDIT_PROLONG=1)),
                           (4, 5, dict(AMT_CREDIT_SUM_DEBT=800.0)),
                           (5, 1, dict(AMT_CREDIT_SUM_DEBT=0.0, AMT_CREDIT_SUM_OVERDUE=0.0,
                                       AMT_CREDIT_MAX_OVERDUE=20.0))]:
        for _ in range(n):
            k += 1
            rows.append(dict(SK_ID_CURR=user, SK_ID_BUREAU=k, CREDIT_ACTIVE="Active",
                             AMT_CREDIT_SUM=1000.0, **extra))
    return rows


def _previous():
    rows, k = [], 500
    for user, statuses, insured in [(2, ["Approved", "Refused"], 0),
                                    (3, ["Refused"] * 3, 1),
                                    (4, ["Approved", "Approved", "Refused", "Refused"], 0)]:
        for s in statuses:
            k += 1
            rows.append(dict(SK_ID_PREV=k, SK_ID_CURR=user, NAME_CONTRACT_STATUS=s,
                             NFLAG_INSURED_ON_APPROVAL=insured))
    return rows


def _cards():
    rows = []
    for user, card, months, balance in [(3, 900, 2, 950.0), (4, 901, 10, 500.0)]:
        for m in range(months):
            rows.append(dict(SK_ID_PREV=card, SK_ID_CURR=user, MONTHS_BALANCE=-(m + 1),
                             AMT_BALANCE=balance, AMT_CREDIT_LIMIT_ACTUAL=1000.0,
                             SK_DPD=5 if m == 0 else 0))
    return rows


P, S = PRIMARY_TEXTS, SECONDARY_TEXTS
EXPECTED = {
    1: dict(ext_source_avg=None, credit_to_income_ratio=2.0, income_burden_ratio=0.24,
            external_score_band="very_high", flags={"low_approval_rate"}, borrower=set(),
            total_risk_score=1, risk_level="low", income_tier="medium",
            debt_burden_level="affordable", creditworthiness_tier="very_weak",
            bureau_health_status="no_history", payment_history_status="clean_history",
            financial_wellness_score=65.0, recommended_max_loan=500000.0,
            affordable_monthly_payment=2916.666667, primary=P["standard"], secondary=None),
    2: dict(ext_source_avg=0.75, credit_to_income_ratio=3.0, income_burden_ratio=0.2,
            external_score_band="high", flags=set(), borrower=set(), total_risk_score=0,
            risk_level="low", income_tier="high", debt_burden_level="moderate",
            creditworthiness_tier="strong", bureau_health_status="healthy_bureau",
            payment_history_status="clean_history", financial_wellness_score=96.25,
            recommended_max_loan=720000.0, affordable_monthly_payment=7000.0,
            primary=P["standard"], secondary=None),
    3: dict(ext_source_avg=0.1, credit_to_income_ratio=12.0, income_burden_ratio=0.6,
            external_score_band="very_low", flags=set(RISK_FLAGS),
            borrower={"is_young_borrower", "low_income"}, total_risk_score=12, risk_level="high",
            income_tier="low", debt_burden_level="overextended", creditworthiness_tier="very_weak",
            bureau_health_status="concerning_bureau", payment_history_status="has_overdue",
            financial_wellness_score=20.0, recommended_max_loan=40000.0,
            affordable_monthly_payment=1166.666667, primary=P["high_risk"],
            secondary=S["high_burden"]),
    4: dict(ext_source_avg=0.4, credit_to_income_ratio=10.0, income_burden_ratio=0.4,
            external_score_band="medium", flags=set(), borrower=set(), total_risk_score=0,
            risk_level="low", income_tier="high", debt_burden_level="overextended",
            creditworthiness_tier="moderate", bureau_health_status="concerning_bureau",
            payment_history_status="clean_history", financial_wellness_score=91.0,
            recommended_max_loan=150000.0, affordable_monthly_payment=4375.0,
            primary=P["concerning_bureau"], secondary=S["bureau_debt"]),
    5: dict(ext_source_avg=0.35, credit_to_income_ratio=None, income_burden_ratio=None,
            external_score_band="low",
            flags={"has_bureau_overdue_history", "low_approval_rate", "low_external_score"},
            borrower=set(), total_risk_score=3, risk_level="medium", income_tier="high",
            debt_burden_level="overextended", creditworthiness_tier="weak",
            bureau_health_status="limited_history", payment_history_status="had_overdue",
            financial_wellness_score=40.0, recommended_max_loan=None,
            affordable_monthly_payment=None, primary=P["overextended"], secondary=S["low_scores"]),
}


@pytest.fixture(scope="module")
def assessed_rows(spark):
    landing = {
        "application_train": _frame(spark, "application_train", APPS),
        "bureau": _frame(spark, "bureau", _bureau()),
        "previous_application": _frame(spark, "previous_application", _previous()),
        "credit_card_balance": _frame(spark, "credit_card_balance", _cards()),
    }
    rel = processing_relations(landing)
    features = rel.features()
    return ({r["user_id"]: r for r in assess(features).collect()},
            {r["user_id"]: r for r in decision_guide(features, risk_assessment(features)).collect()})


def _close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(b, float):
        return abs(a - b) < 1e-6
    return a == b


@pytest.mark.parametrize("user", sorted(EXPECTED))
def test_worked_applicant(assessed_rows, user):
    rows, guide = assessed_rows
    row, exp = rows[user], EXPECTED[user]
    for name in ("ext_source_avg", "credit_to_income_ratio", "income_burden_ratio",
                 "external_score_band", "total_risk_score", "risk_level", "income_tier",
                 "debt_burden_level", "creditworthiness_tier", "bureau_health_status",
                 "payment_history_status", "financial_wellness_score", "recommended_max_loan",
                 "affordable_monthly_payment"):
        assert _close(row[name], exp[name]), (name, row[name], exp[name])
    assert {f for f in RISK_FLAGS if row[f] == 1} == exp["flags"]
    assert {f for f in ("is_young_borrower", "is_senior_borrower", "low_income", "high_income")
            if row[f] == 1} == exp["borrower"]
    assert row["primary_recommendation"] == exp["primary"]
    assert row["secondary_recommendation"] == exp["secondary"]
    # With unique keys the joined guide equals the per-row view.
    g = guide[user]
    for name in ("total_risk_score", "risk_level", "financial_wellness_score",
                 "primary_recommendation", "secondary_recommendation"):
        assert _close(g[name], row[name]), name


def test_guide_repeats_and_null_keys(spark):
    """A key staged twice gives four guide rows; a NULL key gets NULL risk columns."""
    apps = APPS[:1] + APPS[:1] + [dict(APPS[1], SK_ID_CURR=None)]
    landing = {
        "application_train": _frame(spark, "application_train", apps),
        "bureau": _frame(spark, "bureau", []),
        "previous_application": _frame(spark, "previous_application", []),
        "credit_card_balance": _frame(spark, "credit_card_balance", []),
    }
    features = processing_relations(landing).features()
    guide = decision_guide(features, risk_assessment(features)).collect()
    assert sum(1 for r in guide if r["user_id"] == 1) == 4
    nulls = [r for r in guide if r["user_id"] is None]
    assert len(nulls) == 1 and nulls[0]["risk_level"] is None
    assert nulls[0]["financial_wellness_score"] == 40.0 + 0.75 * 15
