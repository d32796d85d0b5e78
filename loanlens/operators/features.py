"""The application feature mart: applications joined to their history rollups.

The rollups are aggregated before joining, so every join is many-to-one on
``user_id`` and never fans out. History that matches no application is
dropped; applications without history get 0 for every history measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.expressions import first_match, run_stamp
from loanlens.policy import EXTERNAL_SCORE_BAND_DEFAULT, EXTERNAL_SCORE_BANDS

# Application columns kept in the mart, in order; they keep their NULLs.
APPLICATION_FEATURES = (
    "user_id", "target", "age_years", "gender", "owns_car", "owns_realty", "num_children",
    "num_family_members", "income_type", "education_type", "family_status", "housing_type",
    "occupation_type", "organization_type", "annual_income", "credit_amount", "loan_annuity",
    "goods_price", "contract_type", "annuity_to_credit_ratio", "credit_to_income_ratio",
    "annuity_to_income_ratio", "region_rating", "region_live_mismatch", "region_work_mismatch",
    "city_live_mismatch", "city_work_mismatch", "years_employed", "ext_source_1",
    "ext_source_2", "ext_source_3", "ext_source_avg",
)

# History measures as (mart column, rollup column), in mart order.
BUREAU_FEATURES = (
    ("total_bureau_credits", "total_bureau_credits"),
    ("active_bureau_credits", "active_credits"),
    ("closed_bureau_credits", "closed_credits"),
    ("total_bureau_credit_amount", "total_bureau_credit_amount"),
    ("total_bureau_debt", "total_bureau_debt"),
    ("bureau_debt_ratio", "overall_debt_ratio"),
    ("total_bureau_overdue", "total_overdue_amount"),
    ("max_bureau_overdue_ever", "max_overdue_ever"),
    ("bureau_prolongations", "total_prolongations"),
)
PREVIOUS_FEATURES = (
    ("total_prev_applications", "total_previous_applications"),
    ("prev_approved_count", "approved_count"),
    ("prev_refused_count", "refused_count"),
    ("prev_approval_rate", "approval_rate"),
    ("total_prev_approved_credit", "total_approved_credit"),
    ("avg_prev_interest_rate", "avg_interest_rate_primary"),
    ("avg_prev_down_payment_rate", "avg_down_payment_rate"),
    ("avg_prev_term_months", "avg_term_months"),
    ("prev_insurance_requests", "insurance_requests"),
)
CARD_FEATURES = (
    ("total_cc_records", "total_cc_records"),
    ("avg_cc_balance", "avg_balance"),
    ("avg_cc_limit", "avg_credit_limit"),
    ("avg_cc_utilization", "avg_utilization"),
    ("total_cc_drawings", "total_drawings"),
    ("avg_cc_payment", "avg_payment"),
    ("cc_overdue_rate", "overdue_rate"),
    ("cc_max_dpd", "max_days_past_due"),
)
HISTORY_FEATURES = BUREAU_FEATURES + PREVIOUS_FEATURES + CARD_FEATURES


def _history(rollup: DataFrame, measures, tag: str) -> DataFrame:
    """Select and rename the measures a mart needs before joining.

    Selecting first lets Catalyst drop every unused aggregate, including the
    distinct counts and their extra shuffle stage.
    """
    return rollup.select(F.col("user_id").alias(f"__{tag}_id"),
                         *[F.col(src).alias(out) for out, src in measures])


def income_burden_ratio() -> Column:
    """Yearly annuity over income; needs positive income and positive credit."""
    return F.when((F.col("annual_income") > 0) & (F.col("credit_amount") > 0),
                  F.col("loan_annuity") * 12 / F.col("annual_income"))


def feature_indicators() -> dict[str, Column]:
    """Derived indicators of the feature mart.

    ``income_burden_ratio`` shares the annuity-to-income formula but needs a
    positive credit instead of a positive annuity; ``active_credit_ratio`` is
    0 without bureau credits; ``credit_card_risk_indicator`` is the card
    overdue rate (0 without cards).
    """
    active, total = F.col("active_bureau_credits"), F.col("total_bureau_credits")
    return {
        "income_burden_ratio": income_burden_ratio(),
        "active_credit_ratio": F.when(total > 0, active / total).otherwise(F.lit(0.0)),
        "credit_card_risk_indicator": F.coalesce(F.col("cc_overdue_rate"), F.lit(0.0)),
    }


def external_score_band() -> Column:
    """Band of ``ext_source_avg``; a missing score falls in the top band."""
    e = F.col("ext_source_avg")
    return first_match([(e < bound, label) for bound, label in EXTERNAL_SCORE_BANDS],
                       EXTERNAL_SCORE_BAND_DEFAULT)


def application_features(app_metrics: DataFrame, bureau_agg: DataFrame, prev_agg: DataFrame,
                         card_agg: DataFrame, run_ts: Column | None = None,
                         carry: tuple[str, ...] = ()) -> DataFrame:
    """The 63-column feature mart, one row per application row.

    Three left equi-joins on ``user_id``; a NULL application key matches
    nothing. No join is forced to broadcast: the rollups grow with the number
    of applicants, so the planner picks broadcast only when the measured size
    allows, and otherwise a sort-merge join that reuses the rollups' hash
    partitioning on ``user_id``. Adaptive execution splits a skewed
    application partition if one key repeats heavily. ``carry`` names extra
    application columns (such as ``_loaded_at``) appended after the mart's.
    """
    apps = app_metrics.select(*APPLICATION_FEATURES, *carry)
    joined = apps
    for rollup, measures, tag in ((bureau_agg, BUREAU_FEATURES, "b"),
                                  (prev_agg, PREVIOUS_FEATURES, "p"),
                                  (card_agg, CARD_FEATURES, "c")):
        hist = _history(rollup, measures, tag)
        joined = joined.join(hist, joined["user_id"] == hist[f"__{tag}_id"], "left")
    # One projection call for the 58 kept and defaulted columns keeps planning cheap.
    mart = joined.selectExpr(
        *[f"`{c}`" for c in APPLICATION_FEATURES],
        *[f"COALESCE(`{out}`, 0) AS `{out}`" for out, _ in HISTORY_FEATURES],
        *[f"`{c}`" for c in carry],
    ).withColumn("fct_created_at", run_stamp(run_ts)).withColumns({
        **feature_indicators(),
        "external_score_band": external_score_band(),
    })
    if not carry:
        return mart
    return mart.select(*[c for c in mart.columns if c not in carry], *carry)
