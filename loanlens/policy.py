"""Business rules as data: thresholds, bands and advisory texts.

Each rule list is evaluated in order and the first match wins. The defaults
are the lending policy the marts implement; a caller may build a modified
:class:`Policy` to trial other cut-offs without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Days value that source systems use for "not employed / no date".
NO_DATE_SENTINEL = 365243

# Days per year used to turn day offsets into ages and tenures.
DAYS_PER_YEAR = 365.25


@dataclass(frozen=True)
class RiskThresholds:
    """Cut-offs of the 13 risk flags and the 4 borrower flags."""

    many_bureau_credits: int = 5          # total_bureau_credits >
    high_bureau_debt_ratio: float = 0.8   # bureau_debt_ratio >
    many_refusals: int = 2                # prev_refused_count >
    low_approval_rate: float = 0.5        # prev_approval_rate <
    high_cc_utilization: float = 0.8      # avg_cc_utilization >
    cc_overdue_rate: float = 0.1          # cc_overdue_rate >
    very_low_external_score: float = 0.2  # ext_source_avg <
    low_external_score: float = 0.4       # ext_source_avg <
    high_income_burden: float = 0.4       # income_burden_ratio >
    very_high_credit_to_income: float = 10.0  # credit_to_income_ratio >
    high_risk_score: int = 5              # total_risk_score >= -> high
    medium_risk_score: int = 2            # total_risk_score >= -> medium
    young_age: float = 25.0               # age_years <
    senior_age: float = 60.0              # age_years >
    low_income: float = 50000.0           # annual_income <
    high_income: float = 300000.0         # annual_income >


# External score bands of the feature mart: (upper bound, label); scores at or
# above the last bound, and missing scores, fall in "very_high".
EXTERNAL_SCORE_BANDS = (
    (0.2, "very_low"),
    (0.4, "low"),
    (0.6, "medium"),
    (0.8, "high"),
)
EXTERNAL_SCORE_BAND_DEFAULT = "very_high"

# Income tiers: (upper bound, label); otherwise "high" (missing income included).
INCOME_TIERS = ((50000.0, "low"), (150000.0, "medium"))
INCOME_TIER_DEFAULT = "high"

# Debt burden by credit-to-income ratio: (upper bound, label, loan multiple).
DEBT_BURDEN_LEVELS = (
    (3.0, "affordable", 5),
    (6.0, "moderate", 3),
    (10.0, "stretched", 2),
)
DEBT_BURDEN_DEFAULT = "overextended"
DEBT_BURDEN_DEFAULT_MULTIPLE = 1
MAX_LOAN_INCOME_MULTIPLE = 5

# Creditworthiness by external score: (lower bound, label); else "very_weak".
CREDITWORTHINESS_TIERS = ((0.6, "strong"), (0.4, "moderate"), (0.2, "weak"))
CREDITWORTHINESS_DEFAULT = "very_weak"

# Bureau health: up to this many credits counts as a limited history.
LIMITED_HISTORY_CREDITS = 3
BUREAU_HEALTH_DEBT_BANDS = ((0.5, "healthy_bureau"), (0.8, "moderate_bureau"))
BUREAU_HEALTH_DEFAULT = "concerning_bureau"

# Share of monthly income that a repayment may take.
AFFORDABLE_PAYMENT_SHARE = 0.35

# Financial wellness score: for each segment, the score for risk levels
# low, medium and any other, as (base, weight of ext_source_avg).
WELLNESS_HIGH_INCOME = ((85.0, 15.0), (60.0, 15.0), (40.0, 15.0))
WELLNESS_MEDIUM_INCOME = ((75.0, 10.0), (50.0, 10.0), (30.0, 10.0))
WELLNESS_OTHER = ((65.0, 0.0), (40.0, 0.0), (20.0, 0.0))

# Advisory texts of the decision guide, exactly as published to advisers.
PRIMARY_TEXTS = {
    "high_risk": "High risk profile - recommend debt consolidation and credit counseling before approval",
    "concerning_bureau": "Review bureau history - existing debt levels may impact new loan capacity",
    "high_burden": "Payment-to-income ratio is high - consider smaller loan amount or longer term",
    "low_scores": "External credit scores are low - applicant may benefit from building credit first",
    "overextended": "Current debt levels are high - approval should include debt payoff plan",
    "late_payments": "History of late payments detected - require explanation and additional verification",
    "weak_credit": "Limited credit history - may require co-signer or larger down payment",
    "refusals": "Multiple previous refusals - conduct thorough review of application circumstances",
    "standard": "Profile meets standard criteria - proceed with normal underwriting",
}
SECONDARY_TEXTS = {
    "high_burden": "Monthly payment exceeds 40% of income - stretch loan term to reduce burden",
    "high_utilization": "Credit card utilization is high - require payoff of existing cards as condition",
    "low_scores": "External scores below average - offer credit-builder terms or higher down payment",
    "bureau_debt": "Existing bureau debt is significant - factor into debt-to-income calculation",
    "young_borrower": "Young borrower - consider extended term for lower payments while building history",
}
# Score below which the primary advice points at low external scores.
LOW_SCORE_ADVICE_BELOW = 0.3
# Bureau debt ratio above which the secondary advice mentions bureau debt.
BUREAU_DEBT_ADVICE_ABOVE = 0.5

# Source freshness policy: warn when the newest load is older than this many
# days, error beyond the second limit.
FRESHNESS_WARN_DAYS = 7
FRESHNESS_ERROR_DAYS = 30

# Card utilization bands used by the card rollup.
HIGH_UTILIZATION = 0.9
LOW_UTILIZATION = 0.3


@dataclass(frozen=True)
class Policy:
    risk: RiskThresholds = field(default_factory=RiskThresholds)


DEFAULT_POLICY = Policy()
