"""Portfolio reports over the staged relations and the marts.

Every report is a grouped aggregate, a window, or a join of pre-aggregated
inputs. Grouped reports aggregate map-side before shuffling, so a hot
applicant, card or label only costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.analytics import (
    date_diff,
    weighted_avg,
    with_running_total,
    with_rank_within_group,
    with_share_of_group_total,
)
from loanlens.operators.risk import BORROWER_FLAGS, RISK_FLAGS
from loanlens.sources.schemas import LANDING_TABLES, LOADED_AT

def _count_rows() -> Column:
    return F.count(F.lit(1))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


# --- analytics over staged rows ------------------------------------------------

def limit_weighted_utilization(card_metrics: DataFrame) -> DataFrame:
    """Card utilization per applicant weighted by credit limit."""
    return card_metrics.groupBy("user_id").agg(
        weighted_avg("utilization_ratio", "credit_limit").alias("weighted_utilization"),
        F.sum("credit_limit").alias("total_limit"))


def load_batch_ages(landing: dict[str, DataFrame], as_of: Column) -> DataFrame:
    """Every landing batch's age at ``as_of`` in calendar days, weeks, months and years."""
    parts = [landing[t].groupBy(F.col(LOADED_AT).alias("loaded_at"))
                       .agg(_count_rows().alias("row_count"))
                       .select(F.lit(t).alias("table_name"), "loaded_at", "row_count")
             for t in LANDING_TABLES]
    batches = _union(parts)
    return batches.select(
        "table_name", "loaded_at", "row_count",
        *[date_diff(F.col("loaded_at"), as_of, part).alias(f"{part}s_diff")
          for part in ("day", "week", "month", "year")])


def credit_share_of_applicant_total(bureau_metrics: DataFrame) -> DataFrame:
    """Each external credit's share of its applicant's total credit amount."""
    rows = bureau_metrics.select("user_id", "bureau_credit_id", "total_credit_amount")
    return with_share_of_group_total(rows, "total_credit_amount", "user_id", "credit_share")


def rank_previous_applications(prev: DataFrame) -> DataFrame:
    """Rank each applicant's earlier applications by requested amount, largest first."""
    rows = prev.select("user_id", "prev_application_id", "requested_amount")
    return with_rank_within_group(rows, "requested_amount", "user_id", "amount_rank", "DESC")


def top_bureau_credits_per_applicant(bureau: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` largest external credits of each applicant, ties at the cut included.

    Rows are counted per applicant and amount first, so many equal amounts of
    one applicant are a single row. Of these every task keeps only the ``top``
    largest per applicant before the shuffle; the ranks are then joined back.
    """
    rows = bureau.select("user_id", "bureau_credit_id", "total_credit_amount")
    counts = rows.groupBy(F.col("user_id").alias("__u"), F.col("total_credit_amount").alias("__a")).agg(
        _count_rows().alias("__n"))
    largest = Window.partitionBy("__u").orderBy(F.col("__a").desc_nulls_first())
    best = counts.withColumn("__place", F.row_number().over(largest)).where(F.col("__place") <= top)
    before = F.sum("__n").over(largest.rowsBetween(Window.unboundedPreceding, -1))
    best = best.select("__u", "__a", (F.coalesce(before, F.lit(0)) + 1).cast("int").alias("credit_rank"))
    return (rows.join(best.where(F.col("credit_rank") <= top),
                      F.col("user_id").eqNullSafe(F.col("__u"))
                      & F.col("total_credit_amount").eqNullSafe(F.col("__a")))
                .drop("__u", "__a"))


def income_type_credit_ranks(app_metrics: DataFrame) -> DataFrame:
    """Credit-to-income rank within income type and share of the type's credit.

    Income types are few and large, so both the rank and the share use the
    skew-safe forms: a range-partitioned rank and an aggregate joined back.
    """
    rows = app_metrics.select("user_id", "income_type", "credit_to_income_ratio", "credit_amount")
    ranked = with_rank_within_group(rows, "credit_to_income_ratio", "income_type",
                                    "ratio_rank", "ASC")
    shared = with_share_of_group_total(ranked, "credit_amount", "income_type", "credit_share")
    return shared.select("user_id", "income_type", "credit_to_income_ratio", "ratio_rank",
                         "credit_share")


def card_utilization_by_month(card_metrics: DataFrame) -> DataFrame:
    """Utilization and delinquency trend by month relative to the application."""
    return card_metrics.groupBy("months_balance").agg(
        _count_rows().alias("card_months"),
        F.count_distinct("prev_application_id").alias("cards"),
        F.avg("utilization_ratio").alias("avg_utilization"),
        (F.count_if(F.col("days_past_due") > 0) / _count_rows()).alias("overdue_share"))


def card_utilization_trend(card_metrics: DataFrame, months: int = 12) -> DataFrame:
    """Per applicant, the trend of card utilization over the last ``months`` months.

    ``utilization_slope`` is the least-squares slope of utilization against
    the month offset (per month, positive when utilization rises towards the
    application), over card months with both values known and an offset of
    at least ``-months``. ``regr_slope`` is an algebraic aggregate, merged
    map-side, so an applicant with many card months costs one partial row
    per task. NULL when fewer than two distinct months are known.
    """
    recent = card_metrics.where(F.col("months_balance") >= -months)
    return recent.groupBy("user_id").agg(
        F.count("utilization_ratio").alias("card_months"),
        F.avg("utilization_ratio").alias("avg_utilization"),
        F.regr_slope("utilization_ratio", "months_balance").alias("utilization_slope"))


DPD_BUCKETS = ((0, 0, "current"), (1, 30, "dpd_1_30"), (31, 60, "dpd_31_60"),
               (61, 90, "dpd_61_90"))


def dpd_bucket(dpd: Column) -> Column:
    """Days-past-due bucket; above 90 is ``dpd_90_plus`` and NULL is ``unknown``."""
    expr = F.when(dpd.isNull(), "unknown")
    for lo, hi, label in DPD_BUCKETS:
        expr = expr.when(dpd.between(lo, hi), label)
    return expr.when(dpd > 90, "dpd_90_plus")


def card_dpd_transitions(cards_raw: DataFrame) -> DataFrame:
    """Month-to-month movement of cards between days-past-due buckets.

    Exact repeats count once. Each card month counts as a start at its own
    month and as an end at the month before, so starts and ends of one
    movement meet in a plain aggregate; their numbers multiply to the pairs.
    """
    buckets = [*(label for _, _, label in DPD_BUCKETS), "dpd_90_plus", "unknown"]
    rows = cards_raw.dropDuplicates().where(F.col("SK_ID_PREV").isNotNull() & F.col("MONTHS_BALANCE").isNotNull())
    role = F.explode(F.array(F.lit(0), F.lit(1)))  # 1: the end of a movement
    roles = rows.select("SK_ID_PREV", "MONTHS_BALANCE", dpd_bucket(F.col("SK_DPD")).alias("bucket"), role.alias("end"))
    moves = roles.groupBy("SK_ID_PREV", F.col("MONTHS_BALANCE") - F.col("end")).agg(*[
        F.count_if((F.col("end") == end) & (F.col("bucket") == bucket)).alias(f"{end}_{bucket}")
        for end in (0, 1) for bucket in buckets])
    pairs = [(start, end) for start in buckets for end in buckets]
    sums = moves.agg(*[F.sum(F.col(f"0_{start}") * F.col(f"1_{end}")).alias(f"{start}>{end}") for start, end in pairs])
    stacked = ", ".join(f"'{start}', '{end}', `{start}>{end}`" for start, end in pairs)
    return sums.select(F.expr(f"stack({len(pairs)}, {stacked}) AS (from_bucket, to_bucket, transitions)")).where(
        "transitions > 0")


def card_delinquency_forecast(cards_raw: DataFrame, months: int = 12) -> DataFrame:
    """Expected cards and balance per days-past-due bucket if past movements continue.

    Spark counts the past movements and the newest month of every card; what
    is left is five buckets, which are moved month by month.
    """
    buckets = [*(label for _, _, label in DPD_BUCKETS), "dpd_90_plus"]
    moves = {(row["from_bucket"], row["to_bucket"]): row["transitions"]
             for row in card_dpd_transitions(cards_raw).collect()}
    rates = {}
    for start in buckets:
        total = sum(moves.get((start, end), 0) for end in buckets)
        rates[start] = {end: moves.get((start, end), 0) / total if total else float(start == end) for end in buckets}
    rows = cards_raw.dropDuplicates().where("SK_ID_PREV IS NOT NULL AND MONTHS_BALANCE IS NOT NULL")
    by_month = rows.groupBy("SK_ID_PREV", "MONTHS_BALANCE").agg(*[
        F.struct(F.count_if(dpd_bucket(F.col("SK_DPD")) == bucket).alias("cards"),
                 F.sum(F.when(dpd_bucket(F.col("SK_DPD")) == bucket, F.col("AMT_BALANCE"))).alias("balance")).alias(bucket)
        for bucket in buckets])
    newest = by_month.groupBy("SK_ID_PREV").agg(F.max_by(F.struct(*buckets), "MONTHS_BALANCE").alias("newest"))
    start = newest.agg(*[F.sum(f"newest.{bucket}.{part}").alias(f"{bucket} {part}")
                         for bucket in buckets for part in ("cards", "balance")]).first()
    held = {part: {bucket: float(start[f"{bucket} {part}"] or 0) for bucket in buckets} for part in ("cards", "balance")}
    forecast = []
    for month in range(months + 1):
        forecast += [(month, bucket, held["cards"][bucket], held["balance"][bucket]) for bucket in buckets]
        held = {part: {end: sum(values[begin] * rates[begin][end] for begin in buckets) for end in buckets}
                for part, values in held.items()}
    return cards_raw.sparkSession.createDataFrame(
        forecast, "month int, bucket string, expected_cards double, expected_balance double")


def latest_card_month(cards: DataFrame) -> DataFrame:
    """Newest monthly snapshot of every card (needs ``_loaded_at`` carried through staging).

    One ``max`` over a struct ordered by (month, load time) per card: NULL
    months sort below every month, so they win only when a card has nothing
    else. ``max`` aggregates map-side, so a card with many rows costs one
    partial row per task.
    """
    best = F.max(F.struct("months_balance", LOADED_AT, "user_id", "balance", "credit_limit",
                          "days_past_due", "contract_status")).alias("best")
    return (cards.where(F.col("prev_application_id").isNotNull())
                 .groupBy("prev_application_id").agg(best)
                 .select("prev_application_id", "best.user_id", "best.months_balance",
                         "best.balance", "best.credit_limit", "best.days_past_due",
                         "best.contract_status"))


def bureau_exposure_rollup(bureau_metrics: DataFrame) -> DataFrame:
    """Exposure by credit type and status with per-type subtotals and a grand total."""
    gid = F.grouping_id("credit_type", "credit_status")
    agg = bureau_metrics.rollup("credit_type", "credit_status").agg(
        gid.alias("__gid"),
        _count_rows().alias("credits"),
        F.count_distinct("user_id").alias("applicants"),
        F.sum("total_credit_amount").alias("total_credit"),
        F.sum("current_debt").alias("total_debt"),
        F.sum("overdue_amount").alias("total_overdue"))
    level = F.when(F.col("__gid") == 0, "type_status").when(F.col("__gid") == 1, "type").otherwise("all")
    return agg.select(level.alias("grouping_level"), "credit_type", "credit_status", "credits",
                      "applicants", "total_credit", "total_debt", "total_overdue")


def approval_trend_by_decision_month(prev: DataFrame) -> DataFrame:
    """Approvals and refusals of earlier applications by 30-day period before the application."""
    period = F.floor(F.col("days_since_decision") / 30).cast("bigint")
    status = F.col("contract_status")
    return prev.groupBy(period.alias("decision_period")).agg(
        _count_rows().alias("applications"),
        F.count_if(status == "Approved").alias("approved"),
        F.count_if(status == "Refused").alias("refused"),
        (F.count_if(status == "Approved") / _count_rows()).alias("approval_share"))


# --- landing-table profiles ------------------------------------------------------

def column_null_profile(landing: dict[str, DataFrame]) -> DataFrame:
    """Row, NULL and exact distinct-value counts of every landing column.

    One pass per table: every value becomes a row with the number of its
    column, in a slot of its own type, so numbers and times stay 8 bytes wide.
    Equal values are counted before the shuffle.
    """
    slots = {"double": "number", "string": "text"}
    parts = []
    for table, df in landing.items():
        values = []
        for number, (name, kind) in enumerate(df.dtypes):
            column = F.col(f"`{name}`")
            own = F.unix_micros(column) if kind == "timestamp" else column
            values.append(F.struct(F.lit(number).alias("column"), *[
                (own if slots.get(kind, "whole") == slot else F.lit(None)).cast(slot_type).alias(slot)
                for slot, slot_type in (("whole", "bigint"), ("number", "double"), ("text", "string"))]))
        cells = df.select(F.explode(F.array(*values)).alias("cell")).select("cell.*")
        per_value = cells.groupBy("column", "whole", "number", "text").agg(_count_rows().alias("n"))
        missing = F.coalesce("text", F.col("whole").cast("string"), F.col("number").cast("string")).isNull()
        names = F.array(*[F.lit(name) for name in df.columns])
        parts.append(per_value.groupBy("column").agg(
            F.sum("n").alias("row_count"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("null_rows"),
            F.count_if(~missing).alias("distinct_values"),
        ).select(F.lit(table).alias("table_name"), names[F.col("column")].alias("column_name"), "row_count",
                 F.col("null_rows").cast("bigint").alias("null_rows"), "distinct_values"))
    return _union(parts)


def canonical_label(c: Column) -> Column:
    """Label with surrounding Unicode white space removed, then lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def label_spelling_variants(landing: dict[str, DataFrame]) -> DataFrame:
    """Labels of a string column that differ only in case or surrounding white space."""
    parts = []
    for table, df in landing.items():
        text_cols = [c for c, t in df.dtypes if t == "string"]
        if not text_cols:
            continue
        long = df.select(*text_cols).unpivot([], text_cols, "column_name", "raw_value")
        counted = (long.where(F.col("raw_value").isNotNull())
                       .groupBy("column_name", "raw_value").agg(_count_rows().alias("record_count"))
                       .withColumn("canonical_value", canonical_label(F.col("raw_value"))))
        # Spellings of one label are few, so a window may hold them.
        spellings = _count_rows().over(Window.partitionBy("column_name", "canonical_value"))
        joined = counted.withColumn("__spellings", spellings).where(F.col("__spellings") > 1)
        parts.append(joined.select(F.lit(table).alias("table_name"), "column_name", "raw_value",
                                   "canonical_value", "record_count"))
    return _union(parts)


def applicant_history_coverage(landing: dict[str, DataFrame]) -> DataFrame:
    """How many applicants have bureau, earlier-application and card history.

    The four key columns are tagged and unioned, then reduced per applicant
    with a map-side combine: one shuffle of (id, tags) partials, whatever
    the number of history rows an applicant has.
    """
    tags = {"application_train": "is_app", "bureau": "has_bureau",
            "previous_application": "has_previous", "credit_card_balance": "has_card"}
    parts = [landing[t].select(F.col("SK_ID_CURR").alias("id"),
                               *[F.lit(t == s).alias(flag) for s, flag in tags.items()])
             for t in tags]
    per_id = (_union(parts).where(F.col("id").isNotNull())
              .groupBy("id").agg(*[F.max(flag).alias(flag) for flag in tags.values()]))
    return (per_id.where("is_app")
                  .groupBy("has_bureau", "has_previous", "has_card")
                  .agg(_count_rows().alias("applicants")))


# --- reports over the marts --------------------------------------------------------

def default_rate_by(df: DataFrame, key: str, target: str = "target") -> DataFrame:
    labelled = df.where(F.col(target).isin(0, 1))
    return labelled.groupBy(key).agg(
        _count_rows().alias("applications"),
        F.count_if(F.col(target) == 1).alias("defaults"),
        (F.count_if(F.col(target) == 1) / _count_rows()).alias("default_rate"))


def default_rate_by_risk_level(risk: DataFrame) -> DataFrame:
    return default_rate_by(risk, "risk_level", "loan_defaulted")


def default_rate_by_score_band(features: DataFrame) -> DataFrame:
    return default_rate_by(features, "external_score_band")


def exposure_by_risk_level(assessed: DataFrame) -> DataFrame:
    """Requested credit, recommended limits and wellness per risk level."""
    return assessed.groupBy("risk_level").agg(
        _count_rows().alias("applications"),
        F.sum("credit_amount").alias("total_credit"),
        F.sum("recommended_max_loan").alias("total_recommended_max"),
        F.avg("financial_wellness_score").alias("avg_wellness"),
        F.sum(F.when(F.col("target") == 1, F.col("credit_amount"))).alias("defaulted_credit"))


def loans_above_recommended_max(assessed: DataFrame) -> DataFrame:
    """Applications asking for more credit than their recommended maximum."""
    return (assessed.where(F.col("credit_amount") > F.col("recommended_max_loan"))
                    .select("user_id", "credit_amount", "recommended_max_loan",
                            (F.col("credit_amount") - F.col("recommended_max_loan")).alias("excess"),
                            "risk_level"))


def wellness_by_segment(assessed: DataFrame) -> DataFrame:
    return assessed.groupBy("income_tier", "creditworthiness_tier").agg(
        _count_rows().alias("applications"),
        F.avg("financial_wellness_score").alias("avg_wellness"),
        F.min("financial_wellness_score").alias("min_wellness"),
        F.max("financial_wellness_score").alias("max_wellness"))


def risk_by_segment(assessed: DataFrame) -> DataFrame:
    """Risk mix and observed default rate per income type and contract type.

    A check that the rule score treats segments alike: applications, the
    average score, the share rated high, and the default rate over rows with
    a known outcome (target 0 or 1). Labels are compared as exact text; NULL
    labels form their own segment.
    """
    labelled = F.col("target").isin(0, 1)
    return assessed.groupBy("income_type", "contract_type").agg(
        _count_rows().alias("applications"),
        F.avg("total_risk_score").alias("avg_risk_score"),
        (F.count_if(F.col("risk_level") == "high") / _count_rows()).alias("high_share"),
        F.count_if(labelled).alias("labelled"),
        F.try_divide(F.count_if(labelled & (F.col("target") == 1)).cast("double"),
                     F.count_if(labelled).cast("double")).alias("default_rate"))


DRIFT_FEATURES = ("external_score_band", "risk_level", "income_tier", "debt_burden_level",
                  "creditworthiness_tier")
SHARE_FLOOR = 1e-4


def feature_drift_by_load_week(assessed: DataFrame, features=DRIFT_FEATURES,
                               floor: float = SHARE_FLOOR) -> DataFrame:
    """Population stability index of categorical features per landing week.

    Each week's category shares ``p`` (UTC weeks starting on Monday, from
    ``_loaded_at``) are compared with the shares ``q`` of the first week:
    PSI = sum over categories of (p - q) * ln(p / q), with shares below
    ``floor`` raised to it so an absent category counts without dividing by
    zero. NULL categories count as a category of their own.

    Categories the first week has but a later week lacks are added through
    a per-feature constant (their terms with p at the floor), so the whole
    computation is grouped aggregates and equi-joins, never a product of
    weeks and categories.
    """
    week = F.to_date(F.date_trunc("week", F.col(LOADED_AT)))
    long = (assessed.select(week.alias("load_week"),
                            *[F.col(f).cast("string").alias(f) for f in features])
                    .unpivot(["load_week"], list(features), "feature", "category"))
    counts = long.groupBy("feature", "load_week", "category").agg(_count_rows().alias("n"))
    totals = counts.groupBy(F.col("feature").alias("__f"), F.col("load_week").alias("__w")).agg(
        F.sum("n").alias("__total"))
    shares = (counts.join(totals, (F.col("feature") == F.col("__f"))
                          & (F.col("load_week") == F.col("__w")))
                    .select("feature", "load_week", "category",
                            F.greatest(F.col("n") / F.col("__total"), F.lit(floor)).alias("p"),
                            F.col("__total").alias("applications")))
    # A few rows per feature and week are left here.
    first_week = F.min("load_week").over(Window.partitionBy("feature"))
    base = (shares.withColumn("__first", first_week).where(F.col("load_week") == F.col("__first"))
                  .select(F.col("feature").alias("__bf"), F.col("category").alias("__bc"),
                          F.col("p").alias("q")))

    def term(p: Column, q: Column) -> Column:
        return (p - q) * F.log(p / q)

    absent_all = base.groupBy(F.col("__bf").alias("__af")).agg(
        F.sum(term(F.lit(floor), F.col("q"))).alias("__absent"))
    matched = shares.join(base, (F.col("feature") == F.col("__bf"))
                          & F.col("category").eqNullSafe(F.col("__bc")), "left")
    per_week = matched.groupBy("feature", "load_week").agg(
        F.first("applications").alias("applications"),
        F.sum(F.when(F.col("q").isNull(), term(F.col("p"), F.lit(floor)))
               .otherwise(term(F.col("p"), F.col("q")) - term(F.lit(floor), F.col("q")))).alias("__s"))
    return (per_week.join(absent_all, F.col("feature") == F.col("__af"))
                    .select("feature", F.date_format("load_week", "yyyy-MM-dd").alias("load_week"),
                            "applications", (F.col("__s") + F.col("__absent")).alias("psi")))


def recommendation_counts(assessed: DataFrame) -> DataFrame:
    return assessed.groupBy("primary_recommendation", "secondary_recommendation").agg(
        _count_rows().alias("applications"))


def risk_mix_by_load_day(assessed: DataFrame) -> DataFrame:
    """Risk score mix by UTC landing date (needs ``_loaded_at`` carried through)."""
    day = F.date_format(utc_date(F.col(LOADED_AT)), "yyyy-MM-dd")
    return assessed.groupBy(day.alias("load_date")).agg(
        _count_rows().alias("applications"),
        F.avg("total_risk_score").alias("avg_risk_score"),
        (F.count_if(F.col("risk_level") == "high") / _count_rows()).alias("high_share"))


def _score_counts(risk: DataFrame, score: str) -> DataFrame:
    """Labelled rows per score value: positives and negatives (tiny for the rule score)."""
    return (risk.where(F.col("loan_defaulted").isin(0, 1))
                .groupBy(F.col(score).alias("score"))
                .agg(F.count_if(F.col("loan_defaulted") == 1).alias("pos"),
                     F.count_if(F.col("loan_defaulted") == 0).alias("neg")))


def risk_score_auc(risk: DataFrame, score: str = "total_risk_score") -> DataFrame:
    """Area under the ROC curve of a score, ties counting one half.

    Positives and negatives are counted per score value (a map-side
    aggregate); each value's positives win against the negatives with a
    lower score and tie with those at the same score. The rule score has a
    few values, whose counts are added up directly; for a score with many
    values, such as a model's probability, they are added up in slices.
    """
    counts = _score_counts(risk, score)
    if score == "total_risk_score":
        lower = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
        per_value = counts.withColumn("neg_below", F.coalesce(F.sum("neg").over(lower), F.lit(0)))
    else:
        per_value = with_running_total(counts, "score", "neg", "neg_below")
    return auc_from_counts(per_value)


def auc_from_counts(per_value: DataFrame) -> DataFrame:
    """Positives, negatives and AUC from counts per score value: ``pos``, ``neg`` and ``neg_below``.

    Products of counts are taken as doubles, since they pass 64 bits.
    """
    pos = F.col("pos").cast("double")
    totals = per_value.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("negatives"),
        F.sum(pos * F.col("neg_below") + pos * F.col("neg") * 0.5).alias("wins"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return totals.select("positives", "negatives", F.when(pairs > 0, F.col("wins") / pairs).alias("auc"))


def risk_level_cutoff_sweep(risk: DataFrame, max_cutoff: int = 13) -> DataFrame:
    """Volume and default rate approved if every score at or above a cutoff were declined.

    Labelled rows are first counted per score value (map-side), then the
    cutoff list is outer-joined to those counts on equality and the counts
    are accumulated from the highest key down. The table being accumulated
    has one row per cutoff or score value (a few dozen at most), so the
    ordered window over it runs in one small task.
    """
    spark = risk.sparkSession
    counts = _score_counts(risk, "total_risk_score")
    cutoffs = spark.range(0, max_cutoff + 1).select(F.col("id").cast("int").alias("cutoff"))
    keyed = cutoffs.join(counts, F.col("cutoff") == F.col("score"), "full_outer").select(
        "cutoff", F.coalesce(F.col("cutoff"), F.col("score")).alias("key"),
        F.coalesce(F.col("pos") + F.col("neg"), F.lit(0)).alias("n"),
        F.coalesce(F.col("pos"), F.lit(0)).alias("bad"))
    from_top = Window.orderBy(F.col("key").desc()).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    swept = keyed.select(
        "cutoff",
        F.sum("n").over(from_top).alias("declined"),
        F.sum("bad").over(from_top).alias("declined_bad"),
        F.sum("n").over(everything).alias("total"),
        F.sum("bad").over(everything).alias("total_bad"),
    ).where(F.col("cutoff").isNotNull())
    approved = (F.col("total") - F.col("declined")).cast("bigint")
    approved_bad = (F.col("total_bad") - F.col("declined_bad")).cast("bigint")
    return swept.select(
        "cutoff", F.col("declined").cast("bigint").alias("declined"), approved.alias("approved"),
        approved_bad.alias("approved_defaults"),
        F.when(approved > 0, approved_bad / approved).alias("approved_default_rate"))


def risk_flag_prevalence(risk: DataFrame) -> DataFrame:
    """How often each flag fires, and the default rate with and without it.

    One global aggregate computes every flag's counts at once (map-side
    partials, a single-row result), which is then stacked to one row per flag.
    """
    labelled = risk.where(F.col("loan_defaulted").isin(0, 1))
    flags = RISK_FLAGS + BORROWER_FLAGS
    bad = F.col("loan_defaulted") == 1
    aggs = [_count_rows().alias("__n"), F.count_if(bad).alias("__bad")]
    for f in flags:
        aggs += [F.count_if(F.col(f) == 1).alias(f"{f}__n"),
                 F.count_if((F.col(f) == 1) & bad).alias(f"{f}__bad")]
    totals = labelled.agg(*aggs)
    stacked = ", ".join(f"'{f}', `{f}__n`, `{f}__bad`" for f in flags)
    long = totals.select("__n", "__bad",
                         F.expr(f"stack({len(flags)}, {stacked}) as (flag_name, flagged, flagged_bad)"))
    other = F.col("__n") - F.col("flagged")
    other_bad = F.col("__bad") - F.col("flagged_bad")
    return long.select(
        "flag_name", F.col("flagged").cast("bigint").alias("flagged"),
        F.when(F.col("flagged") > 0, F.col("flagged_bad") / F.col("flagged")).alias("flagged_default_rate"),
        F.when(other > 0, other_bad / other).alias("unflagged_default_rate"))


def with_stressed_incomes(applications: DataFrame, drop: float) -> DataFrame:
    """Every landed application twice, as it is and with its income cut by a share (``__stressed``)."""
    numbered = applications.withColumn("__row", F.monotonically_increasing_id())
    both = numbered.withColumn("__stressed", F.explode(F.array(F.lit(False), F.lit(True))))
    income = F.col("AMT_INCOME_TOTAL")
    return both.withColumn("AMT_INCOME_TOTAL", F.when(F.col("__stressed"), income * (1 - drop)).otherwise(income))


def risk_level_moves(assessed: DataFrame) -> DataFrame:
    """Applications and credit per pair of risk levels before and after the cut in income."""
    def of(stressed: bool, name: str) -> Column:
        return F.max(F.when(F.col("__stressed") == stressed, F.col(name)))

    rows = assessed.groupBy("__row").agg(
        of(False, "risk_level").alias("base_level"), of(True, "risk_level").alias("stressed_level"),
        of(False, "credit_amount").alias("credit"), of(False, "recommended_max_loan").alias("base_max"),
        of(True, "recommended_max_loan").alias("stressed_max"))
    return rows.groupBy("base_level", "stressed_level").agg(
        _count_rows().alias("applications"), F.sum("credit").alias("total_credit"),
        F.sum("base_max").alias("base_max_loan"), F.sum("stressed_max").alias("stressed_max_loan"))


def changed_scores(before: DataFrame, after: DataFrame) -> DataFrame:
    """Applicants whose highest risk score differs between two risk marts, or who are new in the second."""
    def highest(risk: DataFrame, state: str) -> DataFrame:
        level = F.max_by("risk_level", "total_risk_score")
        return risk.where("user_id IS NOT NULL").groupBy("user_id").agg(
            F.max("total_risk_score").alias(f"{state}_score"), level.alias(f"{state}_level"))

    both = highest(after, "current").join(highest(before, "previous"), "user_id", "left")
    return both.where(~F.col("current_score").eqNullSafe(F.col("previous_score"))).select(
        "user_id", "previous_score", "current_score", "previous_level", "current_level")


# --- estimates -------------------------------------------------------------------

def approx_distinct_applicants(landing: dict[str, DataFrame], log_entries: int = 16) -> DataFrame:
    """Estimated distinct non-NULL applicants per landing table.

    A theta sketch of 2**16 entries: exact up to that many values, and within
    0.4% (one standard error) beyond.
    """
    parts = [df.agg(F.theta_sketch_estimate(F.theta_sketch_agg("SK_ID_CURR", log_entries)).alias("estimate"))
               .select(F.lit(table).alias("table_name"),
                       F.coalesce(F.col("estimate"), F.lit(0)).cast("double").alias("approx_applicants"))
             for table, df in landing.items()]
    return _union(parts)


QUANTILE_FEATURES = ("annual_income", "credit_amount", "credit_to_income_ratio",
                     "ext_source_avg", "avg_cc_utilization")
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_feature_quantiles(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles and quartiles of key features (NULL and NaN skipped).

    One pass of Greenwald-Khanna summaries (``percentile_approx``), merged
    map-side; rank error is at most 1/``accuracy`` of the row count.
    """
    aggs = []
    for f in QUANTILE_FEATURES:
        x = F.col(f)
        clean = F.when(~F.isnan(x), x)
        aggs.append(F.percentile_approx(clean, list(QUANTILES), accuracy).alias(f))
    summary = features.agg(*aggs)
    stacked = ", ".join(f"'{f}', `{f}`" for f in QUANTILE_FEATURES)
    long = summary.select(F.expr(f"stack({len(QUANTILE_FEATURES)}, {stacked}) as (feature, values)"))
    ps = F.array(*[F.lit(p) for p in QUANTILES])
    return long.select("feature", F.posexplode(ps).alias("i", "p"), "values").select(
        "feature", "p", F.col("values")[F.col("i")].cast("double").alias("value"))


def heavy_card_applicants(cards: DataFrame, share: float = 0.0075) -> DataFrame:
    """Applicants owning more than ``share`` of all card-month rows.

    Counts per applicant are combined map-side, so even an applicant with a
    third of the rows costs one partial row per task. The row total is read
    first (a count, answered from file metadata where possible) and applied
    as a literal. The default threshold sits between 0.5% and 1% of the rows,
    so every applicant above 1% is reported and none below 0.5%.
    """
    total = cards.count()
    per_user = cards.groupBy(F.col("SK_ID_CURR").alias("user_id")).agg(_count_rows().alias("rows"))
    return (per_user.where(F.col("rows") > F.lit(total * share))
                    .select("user_id", F.col("rows").cast("double").alias("approx_rows")))


