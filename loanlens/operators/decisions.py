"""The lending decision guide: tiers, wellness score, loan limits and advice.

In every rule list the first match wins. The tier, wellness, limit and
advice builders are plain column expressions over a row that carries the
feature columns and the risk columns they read, so they work both on the
joined decision guide and on feature rows scored with their own risk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.expressions import first_match, run_stamp
from loanlens.operators.risk import with_risk
from loanlens.policy import (
    AFFORDABLE_PAYMENT_SHARE,
    BUREAU_DEBT_ADVICE_ABOVE,
    BUREAU_HEALTH_DEBT_BANDS,
    BUREAU_HEALTH_DEFAULT,
    CREDITWORTHINESS_DEFAULT,
    CREDITWORTHINESS_TIERS,
    DEBT_BURDEN_DEFAULT,
    DEBT_BURDEN_DEFAULT_MULTIPLE,
    DEBT_BURDEN_LEVELS,
    DEFAULT_POLICY,
    INCOME_TIER_DEFAULT,
    INCOME_TIERS,
    LIMITED_HISTORY_CREDITS,
    LOW_SCORE_ADVICE_BELOW,
    MAX_LOAN_INCOME_MULTIPLE,
    PRIMARY_TEXTS,
    SECONDARY_TEXTS,
    WELLNESS_HIGH_INCOME,
    WELLNESS_MEDIUM_INCOME,
    WELLNESS_OTHER,
    Policy,
)

c = F.col

TIER_COLUMNS = ("income_tier", "debt_burden_level", "creditworthiness_tier",
                "bureau_health_status", "payment_history_status")


def income_tier() -> Column:
    income = c("annual_income")
    return first_match([(income < bound, label) for bound, label in INCOME_TIERS],
                       INCOME_TIER_DEFAULT)


def debt_burden_level() -> Column:
    r = c("credit_to_income_ratio")
    return first_match([(r < bound, label) for bound, label, _ in DEBT_BURDEN_LEVELS],
                       DEBT_BURDEN_DEFAULT)


def creditworthiness_tier() -> Column:
    e = c("ext_source_avg")
    return first_match([(e >= bound, label) for bound, label in CREDITWORTHINESS_TIERS],
                       CREDITWORTHINESS_DEFAULT)


def bureau_health_status() -> Column:
    credits, ratio = c("total_bureau_credits"), c("bureau_debt_ratio")
    rules = [(credits == 0, "no_history"),
             (credits <= LIMITED_HISTORY_CREDITS, "limited_history")]
    rules += [(ratio < bound, label) for bound, label in BUREAU_HEALTH_DEBT_BANDS]
    return first_match(rules, BUREAU_HEALTH_DEFAULT)


def payment_history_status() -> Column:
    return first_match([(c("total_bureau_overdue") > 0, "has_overdue"),
                        (c("max_bureau_overdue_ever") > 0, "had_overdue")], "clean_history")


def tier_columns() -> dict[str, Column]:
    return {
        "income_tier": income_tier(),
        "debt_burden_level": debt_burden_level(),
        "creditworthiness_tier": creditworthiness_tier(),
        "bureau_health_status": bureau_health_status(),
        "payment_history_status": payment_history_status(),
    }


def financial_wellness_score() -> Column:
    """Wellness from income tier, creditworthiness and risk level; not clamped.

    Reads ``income_tier``, ``creditworthiness_tier``, ``risk_level`` and
    ``ext_source_avg``; a NULL risk level takes the "any other" column.
    """
    e = c("ext_source_avg")
    level = c("risk_level")
    creditworthy = c("creditworthiness_tier").isin("strong", "moderate")

    def by_level(matrix) -> Column:
        (lo_b, lo_w), (med_b, med_w), (other_b, other_w) = matrix

        def score(base: float, weight: float) -> Column:
            return F.lit(base) + e * F.lit(weight) if weight else F.lit(base)

        return first_match([(level == "low", score(lo_b, lo_w)),
                            (level == "medium", score(med_b, med_w))], score(other_b, other_w))

    return first_match([
        ((c("income_tier") == "high") & creditworthy, by_level(WELLNESS_HIGH_INCOME)),
        ((c("income_tier") == "medium") & creditworthy, by_level(WELLNESS_MEDIUM_INCOME)),
    ], by_level(WELLNESS_OTHER)).cast("double")


def recommended_max_loan() -> Column:
    """Income times a multiple set by the debt burden, capped at five times income."""
    income = c("annual_income")
    multiple = first_match([(c("debt_burden_level") == label, F.lit(k))
                            for _, label, k in DEBT_BURDEN_LEVELS],
                           F.lit(DEBT_BURDEN_DEFAULT_MULTIPLE))
    return F.when(income > 0, F.least(income * MAX_LOAN_INCOME_MULTIPLE, income * multiple))


def affordable_monthly_payment() -> Column:
    income = c("annual_income")
    return F.when(income > 0, income / 12 * AFFORDABLE_PAYMENT_SHARE)


def wellness_columns() -> dict[str, Column]:
    return {
        "financial_wellness_score": financial_wellness_score(),
        "recommended_max_loan": recommended_max_loan(),
        "affordable_monthly_payment": affordable_monthly_payment(),
    }


def primary_recommendation(policy: Policy = DEFAULT_POLICY) -> Column:
    """Main advice: eight ordered rules and a default; never NULL."""
    t = PRIMARY_TEXTS
    return first_match([
        (c("total_risk_score") >= policy.risk.high_risk_score, t["high_risk"]),
        (c("bureau_health_status") == "concerning_bureau", t["concerning_bureau"]),
        (c("income_burden_ratio") > policy.risk.high_income_burden, t["high_burden"]),
        (c("ext_source_avg") < LOW_SCORE_ADVICE_BELOW, t["low_scores"]),
        (c("debt_burden_level") == "overextended", t["overextended"]),
        (c("has_bureau_overdue_history") == 1, t["late_payments"]),
        (c("creditworthiness_tier") == "weak", t["weak_credit"]),
        (c("prev_refused_count") > policy.risk.many_refusals, t["refusals"]),
    ], t["standard"])


def secondary_recommendation() -> Column:
    """Optional second advice: five ordered rules; NULL when none matches."""
    t = SECONDARY_TEXTS
    return first_match([
        (c("high_income_burden") == 1, t["high_burden"]),
        (c("high_cc_utilization") == 1, t["high_utilization"]),
        (c("low_external_score") == 1, t["low_scores"]),
        (c("bureau_debt_ratio") > BUREAU_DEBT_ADVICE_ABOVE, t["bureau_debt"]),
        (c("is_young_borrower") == 1, t["young_borrower"]),
    ])


def with_decisions(scored: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Append tiers, wellness, limits and both recommendations to scored rows."""
    out = scored.withColumns(tier_columns())
    out = out.withColumns(wellness_columns())
    return out.withColumns({
        "primary_recommendation": primary_recommendation(policy),
        "secondary_recommendation": secondary_recommendation(),
    })


def assess(features: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every feature row with its own risk columns and decision columns.

    The per-row view used by the tier, wellness and advice queries and the
    reports; unlike :func:`decision_guide` it never joins.
    """
    return with_decisions(with_risk(features, policy), policy)


GUIDE_FEATURE_COLUMNS = (
    "user_id", "target", "age_years", "gender", "annual_income", "credit_amount",
    "loan_annuity", "goods_price", "contract_type", "annuity_to_income_ratio",
    "credit_to_income_ratio", "ext_source_avg", "bureau_debt_ratio",
    "max_bureau_overdue_ever", "total_bureau_credits", "total_bureau_overdue",
    "prev_refused_count",
)
GUIDE_RISK_COLUMNS = (
    "total_risk_score", "risk_level", "income_burden_ratio", "has_bureau_overdue_history",
    "high_income_burden", "high_cc_utilization", "low_external_score", "is_young_borrower",
)
GUIDE_DERIVED_COLUMNS = (
    *TIER_COLUMNS, "financial_wellness_score", "recommended_max_loan",
    "affordable_monthly_payment", "primary_recommendation", "secondary_recommendation",
)


def decision_guide(features: DataFrame, risk: DataFrame | None = None,
                   policy: Policy = DEFAULT_POLICY, run_ts: Column | None = None) -> DataFrame:
    """The 36-column decision guide mart.

    With ``risk`` (the risk mart), feature rows are left-joined to risk rows
    on ``user_id``: a key repeated n times gives n*n rows and a NULL key gets
    NULL risk columns. Without ``risk``, each feature row uses its own risk
    values and no join or shuffle is planned; the two agree exactly when
    keys are unique and non-NULL.
    """
    if risk is None:
        joined = with_risk(features, policy).select(*GUIDE_FEATURE_COLUMNS, *GUIDE_RISK_COLUMNS)
    else:
        f = features.select(*GUIDE_FEATURE_COLUMNS)
        r = risk.select(F.col("user_id").alias("__risk_id"), *GUIDE_RISK_COLUMNS)
        joined = f.join(r, f["user_id"] == r["__risk_id"], "left").drop("__risk_id")
    return with_decisions(joined, policy).select(
        *GUIDE_FEATURE_COLUMNS, *GUIDE_RISK_COLUMNS, *GUIDE_DERIVED_COLUMNS,
        run_stamp(run_ts).alias("fct_created_at"),
    )
