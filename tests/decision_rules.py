"""The risk flags and the decision guide's rules for one application, as plain conditions.

Written from the rules themselves, to check the jobs that apply them.
"""

from __future__ import annotations


def below(value, *steps):
    """The label of the first limit that the value is below; the last label for NULL and the rest."""
    *limits, rest = steps
    return next((label for limit, label in limits if value is not None and value < limit), rest)


def above(value, limit) -> bool:
    # NaN counts as larger than every number.
    return value is not None and (value > limit or value != value)


def risks(a: dict) -> dict:
    """Flags, score and level of an application that has its features."""
    score, age, income = a["ext_source_avg"], a["age_years"], a["annual_income"]

    def under(value, limit):
        return value is not None and value < limit

    insured, approved = a["prev_insurance_requests"], a["prev_approved_count"]
    counted = {
        "has_credit_prolongations": above(a["bureau_prolongations"], 0),
        "has_bureau_overdue_history": above(a["max_bureau_overdue_ever"], 0),
        "cc_overdue_issues": above(a["cc_overdue_rate"], 0.1),
        "high_income_burden": above(a["income_burden_ratio"], 0.4),
        "high_cc_utilization": above(a["avg_cc_utilization"], 0.8),
        "high_bureau_debt_ratio": above(a["bureau_debt_ratio"], 0.8),
        "multiple_refusals": above(a["prev_refused_count"], 2),
        "high_bureau_credit_count": above(a["total_bureau_credits"], 5),
        "very_high_credit_to_income": above(a["credit_to_income_ratio"], 10),
        "very_low_external_score": under(score, 0.2), "low_external_score": under(score, 0.4),
        "low_approval_rate": under(a["prev_approval_rate"], 0.5)}
    others = {"excessive_insurance": None not in (insured, approved) and insured > approved,
              "is_young_borrower": under(age, 25), "is_senior_borrower": above(age, 60),
              "low_income": under(income, 50_000), "high_income": above(income, 300_000)}
    total = sum(counted.values())
    return {**{flag: int(fires) for flag, fires in {**counted, **others}.items()}, "total_risk_score": total,
            "risk_level": "high" if total >= 5 else "medium" if total >= 2 else "low"}


def decisions(a: dict) -> dict:
    """Tiers, wellness, limits and advice of an application that has its features, flags and level."""
    income, score = a["annual_income"], a["ext_source_avg"]
    out = {
        "income_tier": below(income, (50_000, "low"), (150_000, "medium"), "high"),
        "debt_burden_level": below(a["credit_to_income_ratio"], (3, "affordable"), (6, "moderate"),
                                   (10, "stretched"), "overextended"),
        "payment_history_status": ("has_overdue" if above(a["total_bureau_overdue"], 0) else
                                   "had_overdue" if above(a["max_bureau_overdue_ever"], 0) else "clean_history"),
    }
    out["creditworthiness_tier"] = next(
        (tier for limit, tier in ((0.6, "strong"), (0.4, "moderate"), (0.2, "weak"))
         if score is not None and (score >= limit or score != score)), "very_weak")
    credits = a["total_bureau_credits"]
    if credits is not None and credits <= 3:
        out["bureau_health_status"] = "no_history" if credits == 0 else "limited_history"
    else:
        out["bureau_health_status"] = below(a["bureau_debt_ratio"], (0.5, "healthy_bureau"),
                                            (0.8, "moderate_bureau"), "concerning_bureau")
    creditworthy = out["creditworthiness_tier"] in ("strong", "moderate")
    step = ("low", "medium", "high").index(a["risk_level"])
    if creditworthy and out["income_tier"] == "high":
        out["financial_wellness_score"] = (85, 60, 40)[step] + 15 * score
    elif creditworthy and out["income_tier"] == "medium":
        out["financial_wellness_score"] = (75, 50, 30)[step] + 10 * score
    else:
        out["financial_wellness_score"] = float((65, 40, 20)[step])
    earns = income is not None and income > 0
    times = {"affordable": 5, "moderate": 3, "stretched": 2, "overextended": 1}[out["debt_burden_level"]]
    out["recommended_max_loan"] = income * times if earns else None
    out["affordable_monthly_payment"] = income / 12 * 0.35 if earns else None
    first = (
        (a["total_risk_score"] >= 5,
         "High risk profile - recommend debt consolidation and credit counseling before approval"),
        (out["bureau_health_status"] == "concerning_bureau",
         "Review bureau history - existing debt levels may impact new loan capacity"),
        (above(a["income_burden_ratio"], 0.4),
         "Payment-to-income ratio is high - consider smaller loan amount or longer term"),
        (score is not None and score < 0.3,
         "External credit scores are low - applicant may benefit from building credit first"),
        (out["debt_burden_level"] == "overextended",
         "Current debt levels are high - approval should include debt payoff plan"),
        (a["has_bureau_overdue_history"] == 1,
         "History of late payments detected - require explanation and additional verification"),
        (out["creditworthiness_tier"] == "weak",
         "Limited credit history - may require co-signer or larger down payment"),
        (above(a["prev_refused_count"], 2),
         "Multiple previous refusals - conduct thorough review of application circumstances"),
        (True, "Profile meets standard criteria - proceed with normal underwriting"))
    second = (
        (a["high_income_burden"] == 1, "Monthly payment exceeds 40% of income - stretch loan term to reduce burden"),
        (a["high_cc_utilization"] == 1,
         "Credit card utilization is high - require payoff of existing cards as condition"),
        (a["low_external_score"] == 1,
         "External scores below average - offer credit-builder terms or higher down payment"),
        (above(a["bureau_debt_ratio"], 0.5),
         "Existing bureau debt is significant - factor into debt-to-income calculation"),
        (a["is_young_borrower"] == 1,
         "Young borrower - consider extended term for lower payments while building history"),
        (True, None))
    out["primary_recommendation"] = next(text for fits, text in first if fits)
    out["secondary_recommendation"] = next(text for fits, text in second if fits)
    return out
