"""The smallest change of an application that brings it to a lower risk level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.risk import risk_level_of, with_risk
from loanlens.policy import DEFAULT_POLICY, Policy


def cheapest_way_to_lower_risk(features: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per medium- or high-risk application the cheapest credit cut and debt repayment that lower its level.

    Borrowing less lowers the payment burden and the credit-to-income ratio,
    repaying elsewhere the bureau debt ratio. Each of these three flags goes
    once its ratio is down to the limit, so the cheapest change ends at limits,
    and comparing the few pairs of limits is enough. The changes are NULL if
    no pair lowers the level. A projection of the feature mart: no shuffle.
    """
    limits, nothing = policy.risk, F.lit(0.0)
    scored = with_risk(features, policy)

    def down_to(amount: str, ratio: str, limit: float, flag: str) -> Column:
        """How much less of ``amount`` brings ``ratio`` down to its limit; NULL if it isn't flagged."""
        return F.when(F.col(flag) == 1, F.col(amount) * (1 - limit / F.col(ratio)))

    needs = scored.where(F.col("risk_level") != "low").withColumns({
        "__burden": down_to("credit_amount", "income_burden_ratio", limits.high_income_burden, "high_income_burden"),
        "__credit": down_to("credit_amount", "credit_to_income_ratio", limits.very_high_credit_to_income,
                            "very_high_credit_to_income"),
        "__debt": down_to("total_bureau_debt", "bureau_debt_ratio", limits.high_bureau_debt_ratio, "high_bureau_debt_ratio")})

    def gone(change: Column, needed: str) -> Column:
        return F.coalesce((change >= F.col(needed)).cast("int"), F.lit(0))

    def pair(cut: Column, repaid: Column) -> Column:
        score = F.col("total_risk_score") - gone(cut, "__burden") - gone(cut, "__credit") - gone(repaid, "__debt")
        return F.struct((cut + repaid).alias("total"), cut.alias("cut"), repaid.alias("repaid"), score.alias("score"))

    pairs = F.array(*(pair(cut, repaid) for cut in (nothing, F.col("__burden"), F.col("__credit"))
                      for repaid in (nothing, F.col("__debt"))))
    enough = F.when(F.col("risk_level") == "high", limits.high_risk_score).otherwise(limits.medium_risk_score)
    # NaN and infinite changes, of ratios that are so themselves, help nobody.
    best = F.array_min(F.filter("__pairs", lambda way: (way["total"] < float("inf")) & (way["score"] < F.col("__enough"))))
    return needs.withColumns({"__pairs": pairs, "__enough": enough}).withColumn("__best", best).select(
        "user_id", "risk_level", F.col("__best.cut").alias("credit_cut"), F.col("__best.repaid").alias("debt_repaid"),
        F.col("__best.total").alias("total_change"),
        F.when(F.col("__best").isNotNull(), risk_level_of(F.col("__best.score"), policy)).alias("new_level"))
