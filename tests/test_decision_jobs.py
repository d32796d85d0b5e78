"""Jobs built on the decision guide, against its rules applied to every application in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from decision_rules import decisions, risks
from helpers import assert_rows_match
from loanlens import jobs


@pytest.fixture(scope="module", params=["sf001", "odd"])
def applications(request, spark):
    """The landing folder and its applications with features, flags, level and expected decisions."""
    location = request.getfixturevalue(request.param)
    rows = [row.asDict() for row in jobs.application_features(spark, location).collect()]
    scored = [{**row, **risks(row)} for row in rows]
    return location, [{**row, **decisions(row)} for row in scored]


def _compare(frame, expected):
    names = frame.columns
    assert_rows_match(names, [tuple(r) for r in frame.collect()], names, [tuple(e[n] for n in names) for e in expected],
                      ignore={"fct_created_at"})


@pytest.mark.parametrize("job", ["decision_tiers", "wellness_and_limits", "primary_recommendation",
                                 "secondary_recommendation"])
def test_columns_of_every_application(spark, applications, job):
    location, rows = applications
    _compare(getattr(jobs, job)(spark, location), rows)


def test_guide_has_a_row_for_every_pair_of_repeats(spark, applications):
    location, rows = applications
    by_id = defaultdict(list)
    for row in rows:
        by_id[row["user_id"]].append(row)
    guide = jobs.decision_guide(spark, location)
    assert guide.count() == sum(len(same) ** 2 if user is not None else len(same) for user, same in by_id.items())
    single = {user for user, same in by_id.items() if len(same) == 1 and user is not None}
    guided = guide.where("user_id IS NOT NULL").select(
        "user_id", "income_tier", "debt_burden_level", "primary_recommendation", "secondary_recommendation")
    _compare(spark.createDataFrame([r for r in guided.collect() if r["user_id"] in single], guided.schema),
             [by_id[user][0] for user in single])


def _total(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


def _rank(score):
    return score != score, score  # NaN counts as larger than every number


def _groups(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return [(dict(zip(keys, key)), same) for key, same in groups.items()]


def test_loans_above_recommended_max(spark, applications):
    location, rows = applications
    _compare(jobs.loans_above_recommended_max(spark, location), [
        {**row, "excess": row["credit_amount"] - row["recommended_max_loan"]} for row in rows
        if None not in (row["credit_amount"], row["recommended_max_loan"])
        and row["credit_amount"] > row["recommended_max_loan"]])


def test_exposure_by_risk_level(spark, applications):
    location, rows = applications
    _compare(jobs.exposure_by_risk_level(spark, location), [
        {**key, "applications": len(same), "total_credit": _total(r["credit_amount"] for r in same),
         "total_recommended_max": _total(r["recommended_max_loan"] for r in same),
         "avg_wellness": sum(r["financial_wellness_score"] for r in same) / len(same),
         "defaulted_credit": _total(r["credit_amount"] for r in same if r["target"] == 1)}
        for key, same in _groups(rows, "risk_level")])


def test_recommendation_counts(spark, applications):
    location, rows = applications
    _compare(jobs.recommendation_counts(spark, location), [
        {**key, "applications": len(same)}
        for key, same in _groups(rows, "primary_recommendation", "secondary_recommendation")])


def test_wellness_by_segment(spark, applications):
    location, rows = applications
    expected = []
    for key, same in _groups(rows, "income_tier", "creditworthiness_tier"):
        scores = [r["financial_wellness_score"] for r in same]
        expected.append({**key, "applications": len(same), "avg_wellness": sum(scores) / len(same),
                         "min_wellness": min(scores, key=_rank), "max_wellness": max(scores, key=_rank)})
    _compare(jobs.wellness_by_segment(spark, location), expected)


def _share(part, whole):
    return part / whole if whole else None


def _labelled(rows):
    return [row for row in rows if row["target"] in (0, 1)]


def _defaults(rows):
    return sum(row["target"] == 1 for row in rows)


def test_risk_assessment(spark, applications):
    location, rows = applications
    _compare(jobs.risk_assessment(spark, location).drop("fct_created_at"),
             [{**row, "loan_defaulted": row["target"]} for row in rows])


def test_default_rate_by_risk_level(spark, applications):
    location, rows = applications
    _compare(jobs.default_rate_by_risk_level(spark, location), [
        {**level, "applications": len(same), "defaults": _defaults(same), "default_rate": _defaults(same) / len(same)}
        for level, same in _groups(_labelled(rows), "risk_level")])


def test_risk_flag_prevalence(spark, applications):
    location, rows = applications
    expected = []
    for flag in (name for name in risks(rows[0]) if name not in ("total_risk_score", "risk_level")):
        fired, not_fired = ([row for row in _labelled(rows) if row[flag] == value] for value in (1, 0))
        expected.append({"flag_name": flag, "flagged": len(fired), "flagged_default_rate": _share(_defaults(fired), len(fired)),
                         "unflagged_default_rate": _share(_defaults(not_fired), len(not_fired))})
    _compare(jobs.risk_flag_prevalence(spark, location), expected)


def test_cutoffs_and_ranking_of_the_score(spark, applications):
    location, rows = applications
    expected = []
    for cutoff in range(14):
        approved = [row for row in _labelled(rows) if row["total_risk_score"] < cutoff]
        expected.append({"cutoff": cutoff, "declined": len(_labelled(rows)) - len(approved), "approved": len(approved),
                         "approved_defaults": _defaults(approved),
                         "approved_default_rate": _share(_defaults(approved), len(approved))})
    _compare(jobs.risk_level_cutoff_sweep(spark, location), expected)
    bad, good = ([row["total_risk_score"] for row in rows if row["target"] == target] for target in (1, 0))
    wins = sum((b > g) + (b == g) / 2 for b in bad for g in good)
    _compare(jobs.risk_score_auc(spark, location),
             [{"positives": len(bad), "negatives": len(good), "auc": wins / (len(bad) * len(good))}])


def test_risk_mix_of_segments(spark, applications):
    location, rows = applications
    _compare(jobs.risk_assessment_by_segment(spark, location), [
        {**segment, "applications": len(same), "avg_risk_score": sum(row["total_risk_score"] for row in same) / len(same),
         "high_share": sum(row["risk_level"] == "high" for row in same) / len(same), "labelled": len(_labelled(same)),
         "default_rate": _share(_defaults(same), len(_labelled(same)))}
        for segment, same in _groups(rows, "income_type", "contract_type")])


def test_risk_mix_by_load_day(spark, applications):
    location, _ = applications
    features = jobs.relations(spark, location, keep=("_loaded_at",)).features(carry=("_loaded_at",))
    dated = [{**row, **risks(row)} for row in (
        r.asDict() for r in features.withColumn("load_date", F.date_format("_loaded_at", "yyyy-MM-dd")).collect())]
    _compare(jobs.risk_mix_by_load_day(spark, location), [
        {**day, "applications": len(same), "avg_risk_score": sum(row["total_risk_score"] for row in same) / len(same),
         "high_share": sum(row["risk_level"] == "high" for row in same) / len(same)}
        for day, same in _groups(dated, "load_date")])
