"""Rule-based risk assessment of each application.

Thirteen 0/1 risk flags, a score that sums twelve of them (the insurance flag
is reported but not scored), a risk level and four borrower flags. A NULL
condition gives 0. All of it is a projection of the feature mart: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.expressions import first_match, flag, run_stamp
from loanlens.policy import DEFAULT_POLICY, Policy

RISK_FLAGS = (
    "high_bureau_credit_count", "high_bureau_debt_ratio", "has_bureau_overdue_history",
    "has_credit_prolongations", "multiple_refusals", "low_approval_rate",
    "excessive_insurance", "high_cc_utilization", "cc_overdue_issues",
    "very_low_external_score", "low_external_score", "high_income_burden",
    "very_high_credit_to_income",
)
UNSCORED_FLAGS = ("excessive_insurance",)
SCORED_FLAGS = tuple(f for f in RISK_FLAGS if f not in UNSCORED_FLAGS)
BORROWER_FLAGS = ("is_young_borrower", "is_senior_borrower", "low_income", "high_income")
RISK_LEVELS = ("low", "medium", "high")


def risk_conditions(policy: Policy = DEFAULT_POLICY) -> dict[str, Column]:
    """Condition of each risk flag over feature-mart columns."""
    t = policy.risk
    c = F.col
    return {
        "high_bureau_credit_count": c("total_bureau_credits") > t.many_bureau_credits,
        "high_bureau_debt_ratio": c("bureau_debt_ratio") > t.high_bureau_debt_ratio,
        "has_bureau_overdue_history": c("max_bureau_overdue_ever") > 0,
        "has_credit_prolongations": c("bureau_prolongations") > 0,
        "multiple_refusals": c("prev_refused_count") > t.many_refusals,
        "low_approval_rate": c("prev_approval_rate") < t.low_approval_rate,
        "excessive_insurance": c("prev_insurance_requests") > c("prev_approved_count"),
        "high_cc_utilization": c("avg_cc_utilization") > t.high_cc_utilization,
        "cc_overdue_issues": c("cc_overdue_rate") > t.cc_overdue_rate,
        "very_low_external_score": c("ext_source_avg") < t.very_low_external_score,
        "low_external_score": c("ext_source_avg") < t.low_external_score,
        "high_income_burden": c("income_burden_ratio") > t.high_income_burden,
        "very_high_credit_to_income": c("credit_to_income_ratio") > t.very_high_credit_to_income,
    }


def borrower_conditions(policy: Policy = DEFAULT_POLICY) -> dict[str, Column]:
    t = policy.risk
    return {
        "is_young_borrower": F.col("age_years") < t.young_age,
        "is_senior_borrower": F.col("age_years") > t.senior_age,
        "low_income": F.col("annual_income") < t.low_income,
        "high_income": F.col("annual_income") > t.high_income,
    }


def risk_flags(features: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Append the 13 risk flags as 0/1 int columns."""
    return features.withColumns({name: flag(cond) for name, cond in risk_conditions(policy).items()})


def borrower_flags(features: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Append the 4 borrower flags (outside the score) as 0/1 int columns."""
    return features.withColumns({name: flag(cond)
                                 for name, cond in borrower_conditions(policy).items()})


def risk_score(flagged: DataFrame) -> DataFrame:
    """Append ``total_risk_score``, the unweighted sum of the twelve scored flags."""
    total = None
    for name in SCORED_FLAGS:
        total = F.col(name) if total is None else total + F.col(name)
    return flagged.withColumn("total_risk_score", total)


def risk_level_of(score: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    t = policy.risk
    return first_match([(score >= t.high_risk_score, "high"),
                        (score >= t.medium_risk_score, "medium")], "low")


def risk_level(scored: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Append ``risk_level``: high from 5 points, medium from 2, otherwise low."""
    return scored.withColumn("risk_level", risk_level_of(F.col("total_risk_score"), policy))


def with_risk(features: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Feature rows with their own flags, score and level appended.

    The score is computed once from the flag columns and the level reads it,
    rather than re-evaluating the twelve conditions.
    """
    flagged = borrower_flags(risk_flags(features, policy), policy)
    return risk_level(risk_score(flagged), policy)


RISK_ASSESSMENT_COLUMNS = (
    "user_id", "loan_defaulted", *RISK_FLAGS, "total_risk_score", "risk_level",
    *BORROWER_FLAGS, "income_burden_ratio", "fct_created_at",
)


def risk_assessment(features: DataFrame, policy: Policy = DEFAULT_POLICY,
                    run_ts: Column | None = None) -> DataFrame:
    """The 23-column risk mart, one row per feature row."""
    scored = with_risk(features, policy)
    return scored.select(
        "user_id",
        F.col("target").alias("loan_defaulted"),
        *RISK_FLAGS,
        "total_risk_score",
        "risk_level",
        *BORROWER_FLAGS,
        "income_burden_ratio",
        run_stamp(run_ts).alias("fct_created_at"),
    )
