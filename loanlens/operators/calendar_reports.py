"""Reports that place the relative days and months of the landing tables on the calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.sources.schemas import LOADED_AT

FIRST_DAY, LAST_DAY = -719_162, 2_932_896  # years 1 to 9999, in days since 1970


def application_dates(dates: DataFrame) -> DataFrame:
    """Per application the latest landed value of each date, the earliest date among ties.

    NULL ids and NULL dates never count.
    """
    def latest(name: str) -> Column:
        newest = F.max(F.when(F.col(name).isNotNull(), F.struct(LOADED_AT, (-F.unix_date(name)).alias("day"))))
        return F.date_from_unix_date(-newest["day"]).alias(name)

    return (dates.where("SK_ID_CURR IS NOT NULL").groupBy(F.col("SK_ID_CURR").alias("application"))
                 .agg(latest("APPLICATION_DATE"), latest("DECISION_DATE")))


def month_number(date: Column) -> Column:
    """Months since January of year 0."""
    return (F.year(date) * 12 + F.month(date) - 1).cast("bigint")


def first_of_month(number: Column) -> Column:
    """The first day of a numbered month; NULL outside years 1 to 9999."""
    inside = number.between(12, 9999 * 12 + 11)
    return F.when(inside, F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1)))


def portfolio_by_calendar_month(applications: DataFrame, dates: DataFrame, bureau: DataFrame,
                                cards: DataFrame) -> DataFrame:
    """Applications decided, external credits opened and card balances per calendar month.

    Exact repeat rows count once. History rows are summed per applicant and
    relative time before they meet the dates, so an applicant with many rows
    joins with few.
    """
    known = application_dates(dates)

    def dated(rows: DataFrame) -> DataFrame:
        return rows.join(known, F.col("SK_ID_CURR") == F.col("application"))

    def part(rows: DataFrame, month: Column, **sums: Column) -> DataFrame:
        names = ("decided", "labelled", "defaults", "opened", "balance", "overdue")
        return rows.select(month.alias("month"), *[
            sums.get(name, F.lit(0)).cast("double" if name in ("balance", "overdue") else "bigint").alias(name)
            for name in names])

    target = F.col("TARGET")
    decided = part(dated(applications.dropDuplicates()), first_of_month(month_number(F.col("DECISION_DATE"))),
                   decided=F.lit(1), labelled=F.coalesce(target.isin(0, 1), F.lit(False)).cast("int"),
                   defaults=F.coalesce(target == 1, F.lit(False)).cast("int"))
    credits = bureau.dropDuplicates().groupBy("SK_ID_CURR", "DAYS_CREDIT").agg(F.count(F.lit(1)).alias("n"))
    day = F.unix_date("APPLICATION_DATE") + F.col("DAYS_CREDIT")
    opening = F.when(day.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(day.cast("int")))
    opened = part(dated(credits), first_of_month(month_number(opening)), opened=F.col("n"))
    balances = cards.dropDuplicates().groupBy("SK_ID_CURR", "MONTHS_BALANCE").agg(
        F.sum("AMT_BALANCE").alias("all"), F.sum(F.when(F.col("SK_DPD") > 0, F.col("AMT_BALANCE"))).alias("late"))
    owed = part(dated(balances), first_of_month(month_number(F.col("APPLICATION_DATE")) + F.col("MONTHS_BALANCE")),
                balance=F.coalesce("all", F.lit(0)), overdue=F.coalesce("late", F.lit(0)))
    months = decided.unionByName(opened).unionByName(owed).where("month IS NOT NULL")
    return months.groupBy("month").agg(
        F.sum("decided").alias("applications_decided"),
        F.try_divide(F.sum("defaults"), F.sum("labelled")).alias("default_rate"),
        F.sum("opened").alias("external_credits_opened"), F.sum("balance").alias("card_balance"),
        F.sum("overdue").alias("overdue_balance"))


def card_vintage_delinquency(cards: DataFrame, dates: DataFrame) -> DataFrame:
    """Per opening quarter and month of age: cards observed and the shares that had fallen behind by then.

    Each card becomes one row with its first, last and first late months. It
    counts from age 0, and as late from its first late month, until its last
    month; the changes at each age are added up within the quarter.
    """
    month, dpd = F.col("MONTHS_BALANCE"), F.col("SK_DPD")
    per_card = (cards.where("SK_ID_PREV IS NOT NULL AND SK_ID_CURR IS NOT NULL AND MONTHS_BALANCE IS NOT NULL")
                     .groupBy("SK_ID_PREV", "SK_ID_CURR")
                     .agg(F.min(month).alias("first"), F.max(month).alias("last"), F.collect_set(month).alias("months"),
                          F.min(F.when(dpd > 30, month)).alias("late_30"), F.min(F.when(dpd > 90, month)).alias("late_90")))
    known = application_dates(dates)
    opening = month_number(F.col("APPLICATION_DATE")) + F.col("first")
    quarter = first_of_month(opening - opening % 3)
    cohorts = per_card.join(known, F.col("SK_ID_CURR") == F.col("application")).withColumn("cohort_quarter", quarter)

    def change(at: Column, cards: int = 0, late_30: int = 0, late_90: int = 0, seen: int = 0) -> Column:
        return F.struct((at - F.col("first")).alias("age"), F.lit(cards).alias("cards"), F.lit(late_30).alias("l30"),
                        F.lit(late_90).alias("l90"), F.lit(seen).alias("seen"))

    after = F.col("last") + 1
    changes = F.concat(
        F.array(change(F.col("first"), cards=1), change(after, cards=-1)),
        F.when(F.col("late_30").isNull(), F.array()).otherwise(
            F.array(change(F.col("late_30"), late_30=1), change(after, late_30=-1))),
        F.when(F.col("late_90").isNull(), F.array()).otherwise(
            F.array(change(F.col("late_90"), late_90=1), change(after, late_90=-1))),
        F.transform("months", lambda at: change(at, seen=1)))
    by_age = (cohorts.where("cohort_quarter IS NOT NULL").select("cohort_quarter", F.explode(changes).alias("c"))
                     .groupBy("cohort_quarter", F.col("c.age").alias("months_on_book"))
                     .agg(*[F.sum(f"c.{name}").alias(name) for name in ("cards", "l30", "l90", "seen")]))
    so_far = Window.partitionBy("cohort_quarter").orderBy("months_on_book")
    sums = by_age.select("cohort_quarter", "months_on_book", "seen", *[
        F.sum(name).over(so_far).alias(name) for name in ("cards", "l30", "l90")])
    return sums.where("seen > 0").select(
        "cohort_quarter", "months_on_book", "cards", (F.col("l30") / F.col("cards")).alias("ever_30_share"),
        (F.col("l90") / F.col("cards")).alias("ever_90_share"))
