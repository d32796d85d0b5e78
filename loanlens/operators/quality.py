"""Data-quality checks over the landing and staged tables.

Each ``check_*`` returns the violating rows (empty means pass). The suite
runs the fourteen source and staging checks, reports a failure count and a
status per check, and never raises on failure. Every check is a filter, an
aggregate or an anti-join, so each one is a single distributed pass; the
suite unions the per-check counts into one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.policy import FRESHNESS_ERROR_DAYS, FRESHNESS_WARN_DAYS
from loanlens.sources.schemas import (
    APPLICATIONS,
    BUREAU,
    CARD_BALANCES,
    LANDING_TABLES,
    LOADED_AT,
    NOT_NULL_KEYS,
    PREVIOUS,
    UNIQUE_KEYS,
)

# Names of the fourteen checks, in report order, with (table, column) where
# the check is a declared source test.
SUITE = (
    ("unique_application_id", (APPLICATIONS, "SK_ID_CURR")),
    ("not_null_application_id", (APPLICATIONS, "SK_ID_CURR")),
    ("not_null_target", (APPLICATIONS, "TARGET")),
    ("accepted_values_target", (APPLICATIONS, "TARGET")),
    ("not_null_bureau_applicant", (BUREAU, "SK_ID_CURR")),
    ("unique_bureau_id", (BUREAU, "SK_ID_BUREAU")),
    ("not_null_bureau_id", (BUREAU, "SK_ID_BUREAU")),
    ("unique_previous_id", (PREVIOUS, "SK_ID_PREV")),
    ("not_null_previous_id", (PREVIOUS, "SK_ID_PREV")),
    ("not_null_previous_applicant", (PREVIOUS, "SK_ID_CURR")),
    ("bureau_user_exists", None),
    ("positive_amounts", None),
    ("unique_applications", None),
    ("valid_age", None),
)
CHECK_NAMES = tuple(name for name, _ in SUITE)
ACCEPTED_TARGETS = (0, 1)
MIN_AGE, MAX_AGE = 18, 100


# --- generic checks -------------------------------------------------------

def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("key_value"))
              .agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Non-NULL values outside ``values``, with their row counts; NULL passes."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(*values))
              .groupBy(c.alias("value"))
              .agg(F.count(F.lit(1)).alias("record_count")))


# --- source-table checks --------------------------------------------------

def check_unique_keys(landing: dict[str, DataFrame]) -> DataFrame:
    """Repeated non-NULL values of the three keyed source columns."""
    parts = [check_unique(landing[table], column).select(
                 F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                 F.col("key_value").cast("bigint"), "occurrences")
             for table, column in UNIQUE_KEYS]
    return _union(parts)


def check_not_null_keys(landing: dict[str, DataFrame]) -> DataFrame:
    """NULL count of each of the six must-fill source columns, zeros included.

    One global aggregate per table (no shuffle beyond the single final merge).
    """
    parts = []
    for table in (APPLICATIONS, BUREAU, PREVIOUS):
        cols = [c for t, c in NOT_NULL_KEYS if t == table]
        counts = landing[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(counts.select(
            F.lit(table).alias("table_name"),
            F.expr(f"stack({len(cols)}, {stacked}) as (column_name, null_rows)")))
    return _union(parts)


def check_target_values(apps_raw: DataFrame) -> DataFrame:
    """TARGET values other than 0 and 1, with their row counts."""
    return check_accepted_values(apps_raw, "TARGET", ACCEPTED_TARGETS).select(
        F.col("value").cast("bigint").alias("target_value"), "record_count")


def check_card_orphans(prev_raw: DataFrame, cards_raw: DataFrame) -> DataFrame:
    """Cards whose earlier application is missing, with their month counts.

    Card rows are pre-aggregated per (card, applicant) before the anti-join,
    so the join sees one row per card rather than one per month.
    """
    cards = (cards_raw.groupBy(F.col("SK_ID_PREV").alias("prev_application_id"),
                               F.col("SK_ID_CURR").alias("user_id"))
                      .agg(F.count(F.lit(1)).alias("card_months")))
    known = prev_raw.select(F.col("SK_ID_PREV").alias("__prev")).distinct()
    return cards.join(known, cards["prev_application_id"] == known["__prev"], "left_anti")


def check_duplicate_card_months(cards_raw: DataFrame) -> DataFrame:
    """(card, month) pairs reported more than once, with their distinct versions.

    Exact: rows are first reduced to distinct full rows with their
    multiplicities, then grouped by (card, month); NULLs form groups.
    """
    cols = [f"`{c}`" for c in cards_raw.columns]
    versions = cards_raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return (versions.groupBy(F.col("SK_ID_PREV").alias("prev_application_id"),
                             F.col("MONTHS_BALANCE").alias("months_balance"))
                    .agg(F.sum("__n").alias("record_count"),
                         F.count(F.lit(1)).alias("distinct_versions"))
                    .where(F.col("record_count") > 1))


# --- staged-table checks --------------------------------------------------

def check_bureau_orphans(stg_bureau: DataFrame, stg_apps: DataFrame) -> DataFrame:
    """External-credit rows whose applicant has no application; NULL keys included.

    The application ids are de-duplicated (map-side) before the anti-join, so
    an id repeated many times does not weigh on one task; the bureau side
    keeps every row, and adaptive execution splits a skewed bureau partition.
    """
    keys = stg_apps.select(F.col("user_id").alias("__app_id")).distinct()
    return (stg_bureau.select("user_id", "bureau_credit_id")
                      .join(keys, F.col("user_id") == F.col("__app_id"), "left_anti"))


def check_positive_amounts(stg_apps: DataFrame) -> DataFrame:
    """Applications with a zero or negative income, credit or annuity."""
    return (stg_apps.where((F.col("annual_income") <= 0) | (F.col("credit_amount") <= 0)
                           | (F.col("loan_annuity") <= 0))
                    .select("user_id", "annual_income", "credit_amount", "loan_annuity"))


def check_duplicate_applications(stg_apps: DataFrame) -> DataFrame:
    """Application ids staged more than once; repeated NULL ids are reported too."""
    return (stg_apps.groupBy("user_id").agg(F.count(F.lit(1)).alias("record_count"))
                    .where(F.col("record_count") > 1))


def not_positive() -> Column:
    """Whether an amount of a staged application is zero or negative; NULL amounts pass."""
    return F.least("annual_income", "credit_amount", "loan_annuity") <= 0  # the smallest that is not NULL


def outside_ages() -> Column:
    return (F.col("age_years") < MIN_AGE) | (F.col("age_years") > MAX_AGE)


def check_age_range(stg_apps: DataFrame) -> DataFrame:
    """Applicants younger than 18 or older than 100; the limits and NULL pass."""
    return stg_apps.where(outside_ages()).select("user_id", "age_years")


# --- the suite ------------------------------------------------------------

def failing_rows(landing: dict[str, DataFrame], stg_apps: DataFrame,
                 stg_bureau: DataFrame, select: tuple[str, ...] | None = None) -> DataFrame:
    """Every row each check returns, tagged with the check name.

    ``offending_value`` is the tested value as text (NULL for not-NULL checks
    and NULL keys) and ``record_count`` the number of source rows behind it.
    Checks that judge each row by itself share one scan per table.
    """
    wanted = set(select or CHECK_NAMES)
    unknown = wanted - set(CHECK_NAMES)
    if unknown:
        raise ValueError(f"unknown checks: {sorted(unknown)}")

    def tagged(name: str, df: DataFrame, value: Column, count: Column) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"),
                         value.cast("string").alias("offending_value"),
                         count.cast("bigint").alias("record_count"))

    one = F.lit(1)
    staged = {"SK_ID_CURR": "user_id", "TARGET": "target"}
    by_row: dict[str, list[Column]] = {}

    def judge(table: str, name: str, fails: Column, value: Column) -> None:
        by_row.setdefault(table, []).append(F.when(fails, F.struct(
            F.lit(name).alias("check_name"), value.cast("string").alias("offending_value"),
            F.lit(1).cast("bigint").alias("record_count"))))

    parts = []
    for name, source in SUITE:
        if name not in wanted:
            continue
        if name.startswith("unique_") and source is not None:
            table, column = source
            parts.append(tagged(name, check_unique(landing[table], column),
                                F.col("key_value"), F.col("occurrences")))
        elif name.startswith("not_null_"):
            table, column = source
            judge(table, name, F.col(staged[column] if table == APPLICATIONS else column).isNull(), F.lit(None))
        elif name == "accepted_values_target":
            parts.append(tagged(name, check_accepted_values(
                landing[APPLICATIONS], "TARGET", ACCEPTED_TARGETS),
                F.col("value"), F.col("record_count")))
        elif name == "bureau_user_exists":
            parts.append(tagged(name, check_bureau_orphans(stg_bureau, stg_apps),
                                F.col("user_id"), one))
        elif name == "positive_amounts":
            judge(APPLICATIONS, name, not_positive(), F.col("user_id"))
        elif name == "unique_applications":
            parts.append(tagged(name, check_duplicate_applications(stg_apps),
                                F.col("user_id"), F.col("record_count")))
        elif name == "valid_age":
            judge(APPLICATIONS, name, outside_ages(), F.col("user_id"))
    for table, failures in by_row.items():
        rows = stg_apps if table == APPLICATIONS else landing[table]
        parts.append(rows.select(F.inline(F.array_compact(F.array(*failures)))))
    return _union(parts)


# What a row of a landing table adds to the key it is counted under.
APPLICATION, TARGET, BUREAU_APPLICANT, BUREAU_ID, PREVIOUS_ID = (
    "application", "target", "bureau_applicant", "bureau_id", "previous_id")
COUNTERS = ("null_target", "not_positive", "bad_age", "null_applicant")


def key_rows(stg_apps: DataFrame, bureau_raw: DataFrame, prev_raw: DataFrame) -> DataFrame:
    """Every landing row under each key that a check counts it by, with 0/1 counters.

    Applications count by id and by target, external credits by applicant and
    by credit id, earlier applications by id. Each table is read once. Works
    on batches and streams alike.
    """
    def keyed(df: DataFrame, keys: dict[str, Column], **flags: Column) -> DataFrame:
        first = next(iter(keys))  # counters belong to one of the keys, or they would add up twice
        entries = [F.struct(F.lit(source).alias("source"), key.cast("bigint").alias("key"), *[
                       (F.when(flags[name], 1).otherwise(0) if name in flags and source == first
                        else F.lit(0)).alias(name) for name in COUNTERS])
                   for source, key in keys.items()]
        return df.select(F.explode(F.array(*entries)).alias("entry")).select("entry.*")

    apps = keyed(stg_apps, {APPLICATION: F.col("user_id"), TARGET: F.col("target")},
                 null_target=F.col("target").isNull(), not_positive=not_positive(),
                 bad_age=outside_ages())
    bureau = keyed(bureau_raw, {BUREAU_APPLICANT: F.col("SK_ID_CURR"), BUREAU_ID: F.col("SK_ID_BUREAU")})
    prev = keyed(prev_raw, {PREVIOUS_ID: F.col("SK_ID_PREV")}, null_applicant=F.col("SK_ID_CURR").isNull())
    return apps.unionByName(bureau).unionByName(prev)


def count_keys(rows: DataFrame) -> DataFrame:
    """Rows and counter sums of every (source, key)."""
    return rows.groupBy("source", "key").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in COUNTERS])


def report_from_keys(counted: DataFrame, names: tuple[str, ...] = CHECK_NAMES) -> DataFrame:
    """Failures and status of the named checks from the counts per key."""
    key, n, source = F.col("key"), F.col("n"), F.col("source")
    # Applicants of external credits meet the applications with the same id.
    applicant = source.isin(APPLICATION, BUREAU_APPLICANT)
    pairs = counted.groupBy(F.when(applicant, "applicant").otherwise(source).alias("kind"), "key").agg(
        *[F.coalesce(F.sum(F.when(source == name, n)), F.lit(0)).alias(name)
          for name in (APPLICATION, TARGET, BUREAU_APPLICANT, BUREAU_ID, PREVIOUS_ID)],
        *[F.sum(name).alias(name) for name in COUNTERS])

    def repeated(name: str) -> Column:
        return F.count_if(key.isNotNull() & (F.col(name) > 1))

    def null_keys(name: str) -> Column:
        return F.sum(F.when(key.isNull(), F.col(name)))

    failures = {
        "unique_application_id": repeated(APPLICATION), "not_null_application_id": null_keys(APPLICATION),
        "not_null_target": F.sum("null_target"),
        "accepted_values_target": F.count_if(~key.isin(*ACCEPTED_TARGETS) & (F.col(TARGET) > 0)),
        "not_null_bureau_applicant": null_keys(BUREAU_APPLICANT), "unique_bureau_id": repeated(BUREAU_ID),
        "not_null_bureau_id": null_keys(BUREAU_ID), "unique_previous_id": repeated(PREVIOUS_ID),
        "not_null_previous_id": null_keys(PREVIOUS_ID), "not_null_previous_applicant": F.sum("null_applicant"),
        "bureau_user_exists": F.sum(F.when(key.isNull() | (F.col(APPLICATION) == 0), F.col(BUREAU_APPLICANT))),
        "positive_amounts": F.sum("not_positive"), "unique_applications": F.count_if(F.col(APPLICATION) > 1),
        "valid_age": F.sum("bad_age"),
    }
    counts = pairs.agg(*[F.coalesce(failures[name], F.lit(0)).cast("bigint").alias(name) for name in names])
    stacked = ", ".join(f"'{name}', `{name}`" for name in names)
    return counts.select(F.expr(f"stack({len(names)}, {stacked}) AS (check_name, failures)")).withColumn(
        "status", _status(F.col("failures")))


def _status(failures: Column) -> Column:
    return F.when(failures == 0, "pass").otherwise("fail")


def read_failing_rows(spark: SparkSession, path: str) -> DataFrame:
    """Stored failing rows; none where every check passed."""
    return spark.read.schema("offending_value string, record_count bigint, check_name string").parquet(path)


def quality_report(landing: dict[str, DataFrame], stg_apps: DataFrame, stg_bureau: DataFrame,
                   select: tuple[str, ...] | None = None, store_at: str | None = None) -> DataFrame:
    """Failure count and pass/fail status of each selected check.

    A check's failures are the rows it returns. Checks with no failing row
    report 0, and nothing raises on failure. The counts come from one pass
    over each table. With ``store_at`` the failing rows themselves are written
    there first as Parquet, one folder per check, and counted as written.
    """
    names = tuple(n for n in CHECK_NAMES if n in set(select or CHECK_NAMES))
    if unknown := set(select or ()) - set(CHECK_NAMES):
        raise ValueError(f"unknown checks: {sorted(unknown)}")
    if store_at is None:
        return report_from_keys(count_keys(key_rows(stg_apps, landing[BUREAU], landing[PREVIOUS])), names)
    spark = stg_apps.sparkSession
    failing_rows(landing, stg_apps, stg_bureau, select).write.mode("errorifexists").partitionBy(
        "check_name").parquet(store_at)
    counts = read_failing_rows(spark, store_at).groupBy("check_name").agg(F.count(F.lit(1)).alias("found"))
    # The fixed list of check names keeps checks without failing rows in the report.
    order = spark.createDataFrame([(n,) for n in names], "check_name string")
    failures = F.coalesce("found", F.lit(0)).cast("bigint")
    return order.join(counts, "check_name", "left").select(
        "check_name", failures.alias("failures"), _status(failures).alias("status"))


# --- freshness --------------------------------------------------------------

def freshness_status(max_loaded_at: Column, as_of: Column) -> tuple[Column, Column]:
    """Age in whole seconds and pass/warn/error grade of a newest load time.

    The grade compares the exact age (to the microsecond) with the limits, so
    an age of exactly 7 days passes, exactly 30 days warns, and anything
    beyond 30 days errs; a table without rows errs.
    """
    micros = F.unix_micros(as_of) - F.unix_micros(max_loaded_at)
    age = F.floor(micros / 1_000_000).cast("bigint")
    day = 86_400_000_000
    status = (F.when(max_loaded_at.isNull(), "error")
               .when(micros > FRESHNESS_ERROR_DAYS * day, "error")
               .when(micros > FRESHNESS_WARN_DAYS * day, "warn")
               .otherwise("pass"))
    return age, status


def source_freshness(landing: dict[str, DataFrame], as_of: Column) -> DataFrame:
    """Newest ``_loaded_at`` of each landing table, its age at ``as_of`` and its grade.

    ``max`` only reads the load-time column and aggregates map-side, so this
    touches one column of each table.
    """
    parts = [landing[t].agg(F.max(LOADED_AT).alias("max_loaded_at"))
                       .select(F.lit(t).alias("table_name"), "max_loaded_at")
             for t in LANDING_TABLES]
    newest = _union(parts)
    age, status = freshness_status(F.col("max_loaded_at"), as_of)
    return newest.select("table_name", "max_loaded_at", age.alias("age_seconds"),
                         status.alias("status"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "CHECK_NAMES", "check_unique", "check_not_null", "check_accepted_values",
    "check_unique_keys", "check_not_null_keys", "check_target_values", "check_card_orphans",
    "check_duplicate_card_months", "check_bureau_orphans", "check_positive_amounts",
    "check_duplicate_applications", "check_age_range", "failing_rows", "quality_report",
    "source_freshness", "freshness_status", "CARD_BALANCES",
]
