"""The most external credits and credit money that an applicant had open at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_external_debt(bureau: DataFrame) -> DataFrame:
    """Per applicant the most credits open on one day, the first such day, and the highest open amount.

    Every credit is a change on its first day and one after its last. The
    changes are summed per applicant and day and then added up in order of
    days, so an applicant with very many credits has a row per day at most.
    Exact repeat rows count once; credits without a closing day are open to day 0.
    """
    opened, amount = F.col("DAYS_CREDIT"), F.coalesce("AMT_CREDIT_SUM", F.lit(0.0))
    last = F.greatest(opened, F.coalesce("DAYS_ENDDATE_FACT", F.lit(0)))

    def change(day, sign: int):
        return F.struct(day.alias("day"), F.lit(sign).alias("credits"), (sign * amount).alias("amount"))

    changes = (bureau.dropDuplicates().where("SK_ID_CURR IS NOT NULL AND DAYS_CREDIT <= 0")
               .select("SK_ID_CURR", F.inline(F.array(change(opened, 1), change(last + 1, -1)))).where("day <= 0"))
    by_day = changes.groupBy("SK_ID_CURR", "day").agg(F.sum("credits").alias("credits"), F.sum("amount").alias("amount"))
    so_far = Window.partitionBy("SK_ID_CURR").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_on = by_day.select("SK_ID_CURR", "day", F.sum("credits").over(so_far).alias("open"),
                            F.sum("amount").over(so_far).alias("amount"))
    most = F.max(F.struct("open", (-F.col("day")).alias("before")))
    return open_on.where("open > 0").groupBy("SK_ID_CURR").agg(most.alias("most"), F.max("amount").alias("peak_amount")).select(
        "SK_ID_CURR", F.col("most.open").alias("peak_credits"), (-F.col("most.before")).alias("peak_credits_day"), "peak_amount")
