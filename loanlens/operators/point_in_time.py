"""History features and risk of applications as they stood when each was landed.

A model that learns from what became known later looks better than it will be.
Here an application's history ends with its own landing day. History is summed
per applicant and landing day first and those sums are added up over the days,
so no application meets single history rows, and a heavy applicant has as many
rows as there are landing days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.features import income_burden_ratio
from loanlens.operators.reports import utc_date
from loanlens.operators.risk import with_risk
from loanlens.sources.schemas import LOADED_AT

OUTPUT = ("total_bureau_credits", "bureau_debt_ratio", "max_bureau_overdue_ever", "total_prev_applications",
          "prev_refused_count", "prev_approval_rate", "avg_cc_utilization", "cc_overdue_rate", "cc_max_dpd",
          "total_risk_score", "risk_level")


def _status(status: str) -> Column:
    return F.count_if(F.col("contract_status") == status)


def history_by_day(bureau: DataFrame, previous: DataFrame, cards: DataFrame) -> DataFrame:
    """Sums and highest values of every applicant's history rows per landing day."""
    rows = F.count(F.lit(1))
    parts = (
        (bureau, {"sum_credits": rows, "sum_credit": F.sum("total_credit_amount"), "sum_debt": F.sum("current_debt"),
                  "sum_prolonged": F.sum("num_times_prolonged"), "max_overdue": F.max("max_overdue_amount")}),
        (previous, {"sum_earlier": rows, "sum_approved": _status("Approved"), "sum_refused": _status("Refused"),
                    "sum_insured": F.sum("insurance_requested")}),
        (cards, {"sum_months": rows, "sum_utilization": F.sum("utilization_ratio"),
                 "sum_utilized": F.count("utilization_ratio"), "sum_late": F.count_if(F.col("days_past_due") > 0),
                 "max_late_days": F.max("days_past_due")}))
    whole = None
    for table, measures in parts:
        daily = (table.where("user_id IS NOT NULL").groupBy("user_id", utc_date(F.col(LOADED_AT)).alias("day"))
                 .agg(*(measure.alias(name) for name, measure in measures.items())))
        whole = daily if whole is None else whole.unionByName(daily, allowMissingColumns=True)
    return whole


def known_history(history: DataFrame, days: DataFrame) -> DataFrame:
    """All history up to and including each ``user_id`` and ``day`` of ``days``, as columns of the feature mart."""
    events = history.withColumn("asked", F.lit(False)).unionByName(
        days.distinct().withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("user_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    added = events.select("user_id", "day", "asked", *(
        (F.sum(name) if name.startswith("sum_") else F.max(name)).over(so_far).alias(name)
        for name in history.columns if name not in ("user_id", "day")))

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))

    measures = {
        "total_bureau_credits": F.col("sum_credits"), "bureau_debt_ratio": share("sum_debt", "sum_credit"),
        "max_bureau_overdue_ever": F.col("max_overdue"), "bureau_prolongations": F.col("sum_prolonged"),
        "total_prev_applications": F.col("sum_earlier"), "prev_approved_count": F.col("sum_approved"),
        "prev_refused_count": F.col("sum_refused"), "prev_approval_rate": share("sum_approved", "sum_earlier"),
        "prev_insurance_requests": F.col("sum_insured"), "avg_cc_utilization": share("sum_utilization", "sum_utilized"),
        "cc_overdue_rate": share("sum_late", "sum_months"), "cc_max_dpd": F.col("max_late_days")}
    return added.where("asked").select("user_id", "day", *(column.alias(name) for name, column in measures.items()))


def features_as_known_at_landing(applications: DataFrame, bureau: DataFrame, previous: DataFrame,
                                 cards: DataFrame) -> DataFrame:
    """Every application row with the features and risk that its history gave on its landing day (UTC).

    The tables are staged ones with their load time. History landed later never
    changes a row; an application without history, or without an id, has 0.
    """
    dated = applications.withColumn("day", utc_date(F.col(LOADED_AT)))
    known = known_history(history_by_day(bureau, previous, cards),
                          dated.where("user_id IS NOT NULL").select("user_id", "day"))
    joined = dated.join(known, ["user_id", "day"], "left").withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in known.columns if name not in ("user_id", "day")})
    scored = with_risk(joined.withColumn("income_burden_ratio", income_burden_ratio()))
    return scored.select("user_id", "target", F.col(LOADED_AT).alias("loaded_at"), *OUTPUT)
