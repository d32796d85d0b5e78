"""Row-level metrics appended to the staged relations.

Each operator keeps its input columns and appends new ones, ending with its
own audit stamp. No shuffle: these are projections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.expressions import flag, positive_ratio, ratio, run_stamp


def external_score(apps: DataFrame) -> Column:
    """Combined external score.

    The mean of the three scores when all are present, otherwise the first
    present score in order 1, 2, 3 (so NULL, 0.1, 0.9 gives 0.1, not 0.5).
    NaN counts as present.
    """
    e1, e2, e3 = F.col("ext_source_1"), F.col("ext_source_2"), F.col("ext_source_3")
    return F.coalesce((e1 + e2 + e3) / F.lit(3.0), e1, e2, e3)


def application_ratios() -> dict[str, Column]:
    """The four affordability ratios of an application.

    The yearly annuity-to-income ratio also needs a positive annuity, so a
    zero annuity gives NULL rather than 0.
    """
    return {
        "annuity_to_credit_ratio": ratio("loan_annuity", "credit_amount"),
        "credit_to_income_ratio": ratio("credit_amount", "annual_income"),
        "credit_to_goods_ratio": ratio("credit_amount", "goods_price"),
        "annuity_to_income_ratio": positive_ratio(F.col("loan_annuity") * 12, "annual_income"),
    }


def application_metrics(apps: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Staged applications plus the combined score and four affordability ratios (56 columns)."""
    return apps.withColumns({
        "ext_source_avg": external_score(apps),
        **application_ratios(),
    }).withColumn("int_app_calculated_at", run_stamp(run_ts))


def bureau_metrics(bureau: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Staged external credits plus debt and overdue ratios and an overdue flag (22 columns).

    Negative debt gives a negative ratio; ``is_currently_overdue`` is a bigint.
    """
    return bureau.withColumns({
        "debt_to_credit_ratio": ratio("current_debt", "total_credit_amount"),
        "overdue_to_credit_ratio": ratio("overdue_amount", "total_credit_amount"),
        "is_currently_overdue": flag(F.col("days_overdue") > 0).cast("bigint"),
    }).withColumn("int_bureau_calculated_at", run_stamp(run_ts))


def card_metrics(cards: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Staged card months plus utilization, payment and drawing ratios (28 columns).

    Utilization is not clamped. A month without a payment has a NULL payment
    ratio rather than 0.
    """
    return cards.withColumns({
        "utilization_ratio": ratio("balance", "credit_limit"),
        "payment_to_min_ratio": positive_ratio("current_payment", "min_installment"),
        "drawing_to_limit_ratio": positive_ratio("total_drawings", "credit_limit"),
    }).withColumn("int_credit_card_calculated_at", run_stamp(run_ts))
