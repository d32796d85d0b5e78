"""Per-applicant rollups of external credits, earlier applications and cards.

Each rollup is one ``groupBy("user_id").agg(...)``. Spark plans it as a
partial (map-side) aggregate, a shuffle of one partial row per key and task,
and a final merge, so an applicant that owns a large share of the rows costs
only one partial row per input task. Exact distinct counts add an
(applicant, value) pre-aggregation stage, which also spreads a hot applicant
over many tasks because its rows hash by value as well. NULL keys form one
group; repeated rows count every time; label tests are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.expressions import run_stamp
from loanlens.policy import HIGH_UTILIZATION, LOW_UTILIZATION


def _rows() -> Column:
    return F.count(F.lit(1))


def _where(cond: Column) -> Column:
    """Rows where ``cond`` holds; never NULL."""
    return F.count_if(cond)


BUREAU_DISTINCT_MEASURES = (("num_credit_types", "credit_type"),
                            ("unique_bureau_credits", "bureau_credit_id"))
BUREAU_ROLLUP_COLUMNS = (
    "user_id", "total_bureau_credits", "num_credit_types", "unique_bureau_credits",
    "active_credits", "closed_credits", "total_bureau_credit_amount",
    "avg_bureau_credit_amount", "max_bureau_credit_amount", "min_bureau_credit_amount",
    "total_bureau_debt", "avg_bureau_debt", "avg_annuity", "total_annuity",
    "total_overdue_amount", "max_overdue_ever", "avg_days_overdue", "total_prolongations",
    "avg_days_since_credit", "newest_credit_account_days", "oldest_credit_account_days",
    "overall_debt_ratio",
)


def bureau_rollup_measures(include_distinct: bool = True) -> list[Column]:
    """Aggregate expressions of the bureau rollup; the debt ratio is finished later."""
    status = F.col("credit_status")
    distinct = ([F.count_distinct(src).alias(out) for out, src in BUREAU_DISTINCT_MEASURES]
                if include_distinct else [])
    return [
        _rows().alias("total_bureau_credits"),
        *distinct,
        _where(status == "Active").alias("active_credits"),
        _where(status == "Closed").alias("closed_credits"),
        F.sum("total_credit_amount").alias("total_bureau_credit_amount"),
        F.avg("total_credit_amount").alias("avg_bureau_credit_amount"),
        F.max("total_credit_amount").alias("max_bureau_credit_amount"),
        F.min("total_credit_amount").alias("min_bureau_credit_amount"),
        F.sum("current_debt").alias("total_bureau_debt"),
        F.avg("current_debt").alias("avg_bureau_debt"),
        F.avg("annuity").alias("avg_annuity"),
        F.sum("annuity").alias("total_annuity"),
        F.sum("overdue_amount").alias("total_overdue_amount"),
        F.max("max_overdue_amount").alias("max_overdue_ever"),
        F.avg("days_overdue").alias("avg_days_overdue"),
        F.sum("num_times_prolonged").alias("total_prolongations"),
        F.avg("days_since_credit").alias("avg_days_since_credit"),
        F.min("days_since_credit").alias("newest_credit_account_days"),
        F.max("days_since_credit").alias("oldest_credit_account_days"),
    ]


def finish_bureau_rollup(agg: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Derive the debt ratio from the summed debt and credit, and order the columns.

    The ratio divides the two sums, closed credits included, and is NULL
    unless the summed credit is positive.
    """
    credit, debt = F.col("total_bureau_credit_amount"), F.col("total_bureau_debt")
    return agg.select(
        *[F.when(credit > 0, debt / credit).alias(c) if c == "overall_debt_ratio" else F.col(c)
          for c in BUREAU_ROLLUP_COLUMNS],
        run_stamp(run_ts).alias("int_bureau_aggregated_at"),
    )


def bureau_rollup(bureau_metrics: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """21 measures of an applicant's external credit history (23 columns)."""
    return finish_bureau_rollup(bureau_metrics.groupBy("user_id").agg(*bureau_rollup_measures()),
                                run_ts)


PREVIOUS_DISTINCT_MEASURES = (("unique_applications", "prev_application_id"),
                              ("num_contract_types", "contract_type"),
                              ("num_portfolios", "portfolio"))
PREVIOUS_ROLLUP_COLUMNS = (
    "user_id", "total_previous_applications", "unique_applications", "approved_count",
    "refused_count", "canceled_count", "unused_count", "approval_rate",
    "avg_requested_amount", "max_requested_amount", "total_approved_credit",
    "avg_approved_credit", "avg_interest_rate_primary", "avg_interest_rate_privileged",
    "avg_down_payment", "avg_down_payment_rate", "avg_term_months", "max_term_months",
    "min_term_months", "avg_annuity", "total_annuity", "repeater_count", "new_client_count",
    "refreshed_count", "num_contract_types", "num_portfolios", "insurance_requests",
    "avg_days_since_decision", "earliest_decision_days", "latest_decision_days",
)


def previous_application_rollup_measures(include_distinct: bool = True) -> list[Column]:
    """Aggregate expressions of the earlier-application rollup; the approval rate is finished later."""
    status, client = F.col("contract_status"), F.col("client_type")
    distinct = ([F.count_distinct(src).alias(out) for out, src in PREVIOUS_DISTINCT_MEASURES]
                if include_distinct else [])
    return [
        _rows().alias("total_previous_applications"),
        *distinct,
        _where(status == "Approved").alias("approved_count"),
        _where(status == "Refused").alias("refused_count"),
        _where(status == "Canceled").alias("canceled_count"),
        _where(status == "Unused").alias("unused_count"),
        F.avg("requested_amount").alias("avg_requested_amount"),
        F.max("requested_amount").alias("max_requested_amount"),
        F.sum("approved_credit").alias("total_approved_credit"),
        F.avg("approved_credit").alias("avg_approved_credit"),
        F.avg("interest_rate_primary").alias("avg_interest_rate_primary"),
        F.avg("interest_rate_privileged").alias("avg_interest_rate_privileged"),
        F.avg("down_payment").alias("avg_down_payment"),
        F.avg("down_payment_rate").alias("avg_down_payment_rate"),
        F.avg("term_months").alias("avg_term_months"),
        F.max("term_months").alias("max_term_months"),
        F.min("term_months").alias("min_term_months"),
        F.avg("annuity").alias("avg_annuity"),
        F.sum("annuity").alias("total_annuity"),
        _where(client == "Repeater").alias("repeater_count"),
        _where(client == "New").alias("new_client_count"),
        _where(client == "Refreshed").alias("refreshed_count"),
        F.sum("insurance_requested").alias("insurance_requests"),
        F.avg("days_since_decision").alias("avg_days_since_decision"),
        F.min("days_since_decision").alias("earliest_decision_days"),
        F.max("days_since_decision").alias("latest_decision_days"),
    ]


def finish_previous_application_rollup(agg: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Derive the approval rate (approved rows over all rows) and order the columns."""
    rate = F.col("approved_count") / F.col("total_previous_applications")
    return agg.select(
        *[rate.alias(c) if c == "approval_rate" else F.col(c) for c in PREVIOUS_ROLLUP_COLUMNS],
        run_stamp(run_ts).alias("int_previous_applications_aggregated_at"),
    )


def previous_application_rollup(prev: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """29 measures of an applicant's earlier applications (31 columns).

    ``approval_rate`` here is a ratio of counts (approved rows / all rows),
    unlike the per-row amount ratio of the same name in staging.
    """
    return finish_previous_application_rollup(
        prev.groupBy("user_id").agg(*previous_application_rollup_measures()), run_ts)


def card_rollup_measures(include_distinct: bool = True) -> list[Column]:
    """The card rollup's aggregate expressions, in output order (``overdue_rate`` excluded)."""
    util = F.col("utilization_ratio")
    distinct = ([F.count_distinct("prev_application_id").alias("num_credit_cards")]
                if include_distinct else [])
    return [
        _rows().alias("total_cc_records"),
        *distinct,
        F.avg("balance").alias("avg_balance"),
        F.max("balance").alias("max_balance"),
        F.min("balance").alias("min_balance"),
        F.stddev_samp("balance").alias("balance_stddev"),
        F.avg("credit_limit").alias("avg_credit_limit"),
        F.max("credit_limit").alias("max_credit_limit"),
        F.avg(util).alias("avg_utilization"),
        F.max(util).alias("max_utilization"),
        _where(util > HIGH_UTILIZATION).alias("high_utilization_count"),
        _where(util < LOW_UTILIZATION).alias("low_utilization_count"),
        F.sum("atm_drawings").alias("total_atm_drawings"),
        F.sum("total_drawings").alias("total_drawings"),
        F.avg("total_drawings").alias("avg_drawings"),
        F.sum("total_drawing_count").alias("total_drawing_transactions"),
        F.avg("current_payment").alias("avg_payment"),
        F.max("current_payment").alias("max_payment"),
        F.sum("total_payment").alias("total_payments"),
        F.avg("total_payment").alias("avg_total_payment"),
        F.avg("payment_to_min_ratio").alias("avg_payment_to_min_ratio"),
        _where(F.col("days_past_due") > 0).alias("overdue_periods"),
        F.avg("days_past_due").alias("avg_days_past_due"),
        F.max("days_past_due").alias("max_days_past_due"),
        F.avg("total_receivable").alias("avg_receivable"),
        F.sum("total_receivable").alias("total_receivable"),
    ]


CARD_ROLLUP_COLUMNS = (
    "user_id", "total_cc_records", "num_credit_cards", "avg_balance", "max_balance",
    "min_balance", "balance_stddev", "avg_credit_limit", "max_credit_limit", "avg_utilization",
    "max_utilization", "high_utilization_count", "low_utilization_count", "total_atm_drawings",
    "total_drawings", "avg_drawings", "total_drawing_transactions", "avg_payment", "max_payment",
    "total_payments", "avg_total_payment", "avg_payment_to_min_ratio", "overdue_periods",
    "avg_days_past_due", "max_days_past_due", "overdue_rate", "avg_receivable",
    "total_receivable",
)


def card_rollup(card_metrics: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """27 measures of an applicant's card behaviour over all cards and months (29 columns).

    ``overdue_rate`` divides overdue months by all months, months with an
    unknown days-past-due included.
    """
    return finish_card_rollup(card_metrics.groupBy("user_id").agg(*card_rollup_measures()), run_ts)


def finish_card_rollup(agg: DataFrame, run_ts: Column | None = None) -> DataFrame:
    """Derive the overdue rate from the counts and order the columns."""
    return agg.select(
        *[(F.col("overdue_periods") / F.col("total_cc_records")).alias(c) if c == "overdue_rate"
          else F.col(c) for c in CARD_ROLLUP_COLUMNS],
        run_stamp(run_ts).alias("int_credit_card_aggregated_at"),
    )
