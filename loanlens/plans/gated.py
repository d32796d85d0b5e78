"""Builds that take only part of the landed rows: those that pass the quality rules, or new loads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.quality import ACCEPTED_TARGETS, MAX_AGE, MIN_AGE
from loanlens.plans.layers import Relations, build_marts
from loanlens.plans.storage import TableStore, new_build_id
from loanlens.policy import DAYS_PER_YEAR
from loanlens.sources.schemas import APPLICATIONS, BUREAU, LANDING_TABLES, LOADED_AT, PREVIOUS

APPLICANT = "SK_ID_CURR"
# Per table: its key, and the rules for single rows; a row that fits one is rejected.
ROW_RULES: dict[str, tuple[str, dict[str, Callable[[], Column]]]] = {
    APPLICATIONS: (APPLICANT, {
        "not_null_application_id": lambda: F.col(APPLICANT).isNull(),
        "accepted_values_target": lambda: F.col("TARGET").isNull() | ~F.col("TARGET").isin(*ACCEPTED_TARGETS),
        "positive_amounts": lambda: F.least("AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY") <= 0,
        "valid_age": lambda: ~(F.abs("DAYS_BIRTH") / DAYS_PER_YEAR).between(MIN_AGE, MAX_AGE)}),
    BUREAU: ("SK_ID_BUREAU", {
        "not_null_bureau_applicant": lambda: F.col(APPLICANT).isNull(),
        "not_null_bureau_id": lambda: F.col("SK_ID_BUREAU").isNull(),
        "bureau_user_exists": lambda: F.col("__applied").isNull()}),
    PREVIOUS: ("SK_ID_PREV", {
        "not_null_previous_id": lambda: F.col("SK_ID_PREV").isNull(),
        "not_null_previous_applicant": lambda: F.col(APPLICANT).isNull()}),
}
UNIQUE_RULES = {APPLICATIONS: "unique_application_id", BUREAU: "unique_bureau_id", PREVIOUS: "unique_previous_id"}
RULES = (*(name for _, rules in ROW_RULES.values() for name in rules), *UNIQUE_RULES.values())


def judge_rows(landing: dict[str, DataFrame], table: str, rules: tuple[str, ...] = RULES) -> DataFrame:
    """The table's rows with the names of the rules that they break in ``reasons``; empty if accepted.

    After the rules for single rows, keys are made unique: of the rows left
    with one key the latest landed is accepted, identical rows as one. If
    different rows share the latest time, none of them is.
    """
    key, single = ROW_RULES[table]
    rows = landing[table]
    if table == BUREAU:
        applied = landing[APPLICATIONS].select(F.col(APPLICANT).alias("__applied")).distinct()
        rows = rows.join(applied, F.col(APPLICANT) == F.col("__applied"), "left")
    broken = [F.when(condition(), F.lit(name)) for name, condition in single.items() if name in rules]
    reasons = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    judged = rows.withColumn("reasons", reasons).drop("__applied")
    if UNIQUE_RULES[table] not in rules:
        return judged
    judged = judged.dropDuplicates()
    passed = F.size("reasons") == 0
    latest = (judged.where(passed & F.col(key).isNotNull()).groupBy(F.col(key).alias("__key"), LOADED_AT).count()
                    .groupBy("__key").agg(F.max(LOADED_AT).alias("__last"), F.max_by("count", LOADED_AT).alias("__same")))
    beaten = passed & F.col("__key").isNotNull() & ((F.col(LOADED_AT) < F.col("__last")) | (F.col("__same") > 1))
    return judged.join(latest, F.col(key) == F.col("__key"), "left").withColumn(
        "reasons", F.when(beaten, F.array(F.lit(UNIQUE_RULES[table]))).otherwise(F.col("reasons"))).drop(
        "__key", "__last", "__same")


def gated_build(spark: SparkSession, landing: dict[str, DataFrame], store: TableStore, rejected_root: str,
                rules: tuple[str, ...] = RULES) -> str:
    """Store rejected rows and accepted rows, build the marts from the latter; return the feature mart's path.

    Rejected rows are stored under ``rejected_root``, a table per landing
    table, with their ``reasons``. The landing tables stay as they are.
    """
    if unknown := set(rules) - set(RULES):
        raise ValueError(f"unknown rules: {sorted(unknown)}")
    build, accepted = new_build_id(), dict(landing)
    for table in ROW_RULES:
        judged = spark.read.parquet(store.write(judge_rows(landing, table, rules), f"judged_{table}", build))
        TableStore(spark, rejected_root).write(judged.where(F.size("reasons") > 0), f"rejected_{table}", build)
        accepted[table] = judged.where(F.size("reasons") == 0).drop("reasons")
    return build_marts(Relations(accepted), store, build)["fct_loan_application_features"]


def refresh_features(landing: dict[str, DataFrame], built: DataFrame, since: Column) -> DataFrame:
    """The feature mart with the rows landed after ``since`` taken in.

    Only applicants with new rows in any table are computed again, from all
    their rows; the others' features are taken from the mart as ``built``.
    Rows without an id are computed again each time.
    """
    changed = None
    for table in LANDING_TABLES:
        ids = landing[table].where(F.col(LOADED_AT) > since).select(F.col(APPLICANT).alias("__id"))
        changed = ids if changed is None else changed.unionByName(ids)
    changed = changed.where("__id IS NOT NULL").distinct()

    def affected(rows: DataFrame, key: str) -> DataFrame:
        return rows.join(changed, F.col(key) == F.col("__id"), "left_semi").unionByName(rows.where(F.col(key).isNull()))

    again = Relations({table: affected(rows, APPLICANT) for table, rows in landing.items()}).features()
    kept = built.where("user_id IS NOT NULL").join(changed, F.col("user_id") == F.col("__id"), "left_anti")
    return kept.unionByName(again)
