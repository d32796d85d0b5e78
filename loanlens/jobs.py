"""Ready-to-run jobs: each takes a Spark session and a landing location.

Every function here reads the four landing tables under ``landing`` (a
folder holding ``<table>.parquet``), runs one piece of the engine over the
whole tables and returns a DataFrame.

Jobs that store results take a ``root`` folder. Marts and landing tables have
a lasting one by default, ``marts`` and ``landing`` in the store under
``spark.checkpoint.dir``, and each run replaces what readers see there. Jobs
that build on what they stored before (merges and streams) continue from the
``root`` they are given; without one they start afresh, so that different
inputs never mix.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators import calendar_reports as calendar
from loanlens.operators import decisions as dec
from loanlens.operators import quality as dq
from loanlens.operators import reports as rp
from loanlens.operators import scoring
from loanlens.operators.card_survival import time_to_card_delinquency as _time_to_delinquency
from loanlens.operators.debt_peaks import peak_external_debt as _peak_debt
from loanlens.operators.evidence import feature_weight_of_evidence as _weight_of_evidence
from loanlens.operators.interest_rates import implied_interest_rates as _implied_rates
from loanlens.operators.point_in_time import features_as_known_at_landing as _features_as_known
from loanlens.operators.portfolio_loss import CORRELATION, loans_at_risk, loss_distribution, with_copies
from loanlens.operators.risk import risk_assessment as _risk_assessment
from loanlens.operators.risk import with_risk
from loanlens.operators.risk_remedies import cheapest_way_to_lower_risk as _cheapest_way
from loanlens.operators.risk_shifts import risk_shift_dates as _risk_shift_dates
from loanlens.operators.similar_applicants import similar_applicant_default_rate as _similar_applicants
from loanlens.operators.version_history import version_history
from loanlens.plans import gated, layers, retention
from loanlens.plans.storage import TableStore, new_build_id
from loanlens.plans.upsert import upsert
from loanlens.session import run_dir, store_dir
from loanlens.sources.landing import ingest, scan_all, scan_source, table_path
from loanlens.streaming import continuous as streams


def _as_of(as_of: str | None):
    """The moment to judge by, in UTC: now, unless one is given."""
    return F.lit(as_of).cast("timestamp") if as_of else F.current_timestamp()


def _utc(spark: SparkSession) -> None:
    """Calendar arithmetic and time stamps of the jobs are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def relations(spark: SparkSession, landing: str, keep: tuple[str, ...] = ()) -> layers.Relations:
    _utc(spark)
    return layers.load_relations(spark, landing, keep=keep)


# --- staging, metrics and rollups ------------------------------------------

def stage_applications(spark: SparkSession, landing: str) -> DataFrame:
    """Typed application rows: renamed, cast, ages and tenures in years, external scores parsed."""
    return relations(spark, landing)["stg_applications"]


def stage_bureau(spark: SparkSession, landing: str) -> DataFrame:
    """Typed external credits, with opening and closing day offsets made positive."""
    return relations(spark, landing)["stg_bureau"]


def stage_previous_applications(spark: SparkSession, landing: str) -> DataFrame:
    """Typed earlier applications with parsed interest rates and three per-row ratios."""
    return relations(spark, landing)["stg_previous_applications"]


def stage_card_balances(spark: SparkSession, landing: str) -> DataFrame:
    """Typed monthly card balances."""
    return relations(spark, landing)["stg_credit_card_balance"]


def application_metrics(spark: SparkSession, landing: str) -> DataFrame:
    """Staged applications plus the combined external score and affordability ratios."""
    return relations(spark, landing)["int_application_metrics"]


def bureau_metrics(spark: SparkSession, landing: str) -> DataFrame:
    """Staged external credits plus debt and overdue ratios and an overdue flag."""
    return relations(spark, landing)["int_bureau_metrics"]


def card_metrics(spark: SparkSession, landing: str) -> DataFrame:
    """Staged card months plus utilization, payment-to-minimum and drawing ratios."""
    return relations(spark, landing)["int_credit_card_metrics"]


def bureau_rollup(spark: SparkSession, landing: str) -> DataFrame:
    """Each applicant's external credit history in 21 measures."""
    return relations(spark, landing)["int_bureau_aggregated"]


def previous_application_rollup(spark: SparkSession, landing: str) -> DataFrame:
    """Each applicant's earlier applications in 29 measures."""
    return relations(spark, landing)["int_previous_applications_aggregated"]


def card_rollup(spark: SparkSession, landing: str) -> DataFrame:
    """Each applicant's card behaviour over all cards and months in 27 measures."""
    return relations(spark, landing)["int_credit_card_aggregated"]


# --- marts -------------------------------------------------------------------

def application_features(spark: SparkSession, landing: str) -> DataFrame:
    """The 63-column feature mart (not stored)."""
    return relations(spark, landing).features()


def assessed(spark: SparkSession, landing: str) -> DataFrame:
    """Feature rows with their own risk, tier, wellness and advice columns."""
    return dec.assess(relations(spark, landing).features())


def risk_assessment(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """The risk mart, stored as a table in place of the earlier one and read back."""
    features = relations(spark, landing).features()
    store = TableStore(spark, root or store_dir(spark, "marts"))
    path = store.write(_risk_assessment(features), "fct_loan_risk_assessment", new_build_id())
    return spark.read.parquet(path)


def decision_tiers(spark: SparkSession, landing: str) -> DataFrame:
    """Income, debt-burden, creditworthiness, bureau-health and payment-history tiers per application."""
    return assessed(spark, landing).select("user_id", *dec.TIER_COLUMNS)


def wellness_and_limits(spark: SparkSession, landing: str) -> DataFrame:
    """Financial wellness score, recommended maximum loan and affordable monthly payment."""
    return assessed(spark, landing).select(
        "user_id", "financial_wellness_score", "recommended_max_loan", "affordable_monthly_payment")


def primary_recommendation(spark: SparkSession, landing: str) -> DataFrame:
    """The main advisory text of each application (eight ordered rules and a default)."""
    return assessed(spark, landing).select("user_id", "primary_recommendation")


def secondary_recommendation(spark: SparkSession, landing: str) -> DataFrame:
    """The optional second advisory text of each application (five ordered rules)."""
    return assessed(spark, landing).select("user_id", "secondary_recommendation")


def decision_guide(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """The decision guide mart from a full build, stored in place of the earlier one and read back."""
    store = TableStore(spark, root or store_dir(spark, "marts"))
    paths = layers.build_marts(relations(spark, landing), store)
    return spark.read.parquet(paths["fct_loan_decision_guide"])


def high_bureau_debt_applicants(spark: SparkSession, landing: str) -> DataFrame:
    """Applications owing more than 80% of their total external credit."""
    features = relations(spark, landing).features()
    return (features.where(F.col("bureau_debt_ratio") > 0.8)
                    .select("user_id", "total_bureau_credits", "total_bureau_debt",
                            "total_bureau_credit_amount", "bureau_debt_ratio"))


# --- data quality --------------------------------------------------------------

def _landing(spark: SparkSession, landing: str) -> dict[str, DataFrame]:
    _utc(spark)
    return scan_all(spark, landing)


def _table(spark: SparkSession, landing: str, table: str) -> DataFrame:
    _utc(spark)
    return scan_source(spark, landing, table)


def check_unique_keys(spark: SparkSession, landing: str) -> DataFrame:
    """Repeated non-NULL values of the three keyed source columns."""
    return dq.check_unique_keys(_landing(spark, landing))


def check_not_null_keys(spark: SparkSession, landing: str) -> DataFrame:
    """NULL counts of the six source columns that must be filled."""
    return dq.check_not_null_keys(_landing(spark, landing))


def check_target_values(spark: SparkSession, landing: str) -> DataFrame:
    """TARGET values other than 0 and 1."""
    return dq.check_target_values(_table(spark, landing, "application_train"))


def check_bureau_orphans(spark: SparkSession, landing: str) -> DataFrame:
    """External-credit rows whose applicant has no application."""
    rel = relations(spark, landing)
    return dq.check_bureau_orphans(rel["stg_bureau"], rel["stg_applications"])


def check_positive_amounts(spark: SparkSession, landing: str) -> DataFrame:
    """Applications with a zero or negative income, credit or annuity."""
    return dq.check_positive_amounts(relations(spark, landing)["stg_applications"])


def check_duplicate_applications(spark: SparkSession, landing: str) -> DataFrame:
    """Application ids staged more than once, a repeated NULL id included."""
    return dq.check_duplicate_applications(relations(spark, landing)["stg_applications"])


def check_age_range(spark: SparkSession, landing: str) -> DataFrame:
    """Applicants younger than 18 or older than 100."""
    return dq.check_age_range(relations(spark, landing)["stg_applications"])


def check_card_orphans(spark: SparkSession, landing: str) -> DataFrame:
    """Cards in the monthly balances whose earlier application is missing."""
    return dq.check_card_orphans(_table(spark, landing, "previous_application"),
                                 _table(spark, landing, "credit_card_balance"))


def check_duplicate_card_months(spark: SparkSession, landing: str) -> DataFrame:
    """Card months reported more than once, with their distinct versions."""
    return dq.check_duplicate_card_months(_table(spark, landing, "credit_card_balance"))


def run_quality_tests(spark: SparkSession, landing: str, checks: tuple[str, ...] | None = None) -> DataFrame:
    """Failure count and pass/fail status of the fourteen data-quality checks, or of those named."""
    rel = relations(spark, landing)
    return dq.quality_report(rel.landing, rel["stg_applications"], rel["stg_bureau"], checks)


def source_freshness(spark: SparkSession, landing: str, as_of: str | None = None) -> DataFrame:
    """Age of each landing table's newest load, graded pass, warn or error."""
    _utc(spark)
    return dq.source_freshness(_landing(spark, landing), _as_of(as_of))


# --- analytics and reports -------------------------------------------------------

def limit_weighted_utilization(spark: SparkSession, landing: str) -> DataFrame:
    """Card utilization per applicant weighted by credit limit."""
    return rp.limit_weighted_utilization(relations(spark, landing)["int_credit_card_metrics"])


def load_batch_ages(spark: SparkSession, landing: str, as_of: str | None = None) -> DataFrame:
    """Age of every landing batch in calendar days, weeks, months and years."""
    _utc(spark)
    return rp.load_batch_ages(_landing(spark, landing), _as_of(as_of))


def credit_share_of_applicant_total(spark: SparkSession, landing: str) -> DataFrame:
    """Each external credit's share of its applicant's total credit amount."""
    return rp.credit_share_of_applicant_total(relations(spark, landing)["int_bureau_metrics"])


def rank_previous_applications(spark: SparkSession, landing: str) -> DataFrame:
    """Earlier applications ranked by requested amount within applicant."""
    return rp.rank_previous_applications(relations(spark, landing)["stg_previous_applications"])


def top_bureau_credits_per_applicant(spark: SparkSession, landing: str) -> DataFrame:
    """The three largest external credits of each applicant, ties included."""
    return rp.top_bureau_credits_per_applicant(relations(spark, landing)["stg_bureau"])


def income_type_credit_ranks(spark: SparkSession, landing: str) -> DataFrame:
    """Credit-to-income rank and credit share within income type."""
    return rp.income_type_credit_ranks(relations(spark, landing)["int_application_metrics"])


def exposure_by_risk_level(spark: SparkSession, landing: str) -> DataFrame:
    """Requested credit, recommended limits and wellness per risk level."""
    return rp.exposure_by_risk_level(assessed(spark, landing))


def loans_above_recommended_max(spark: SparkSession, landing: str) -> DataFrame:
    """Applications asking for more credit than their recommended maximum."""
    return rp.loans_above_recommended_max(assessed(spark, landing))


def card_utilization_by_month(spark: SparkSession, landing: str) -> DataFrame:
    """Card utilization and delinquency trend by month before the application."""
    return rp.card_utilization_by_month(relations(spark, landing)["int_credit_card_metrics"])


def card_utilization_trend(spark: SparkSession, landing: str) -> DataFrame:
    """Per applicant, the slope of card utilization over the last twelve months."""
    return rp.card_utilization_trend(relations(spark, landing)["int_credit_card_metrics"])


def card_dpd_transitions(spark: SparkSession, landing: str) -> DataFrame:
    """Month-to-month movement of cards between days-past-due buckets."""
    return rp.card_dpd_transitions(_table(spark, landing, "credit_card_balance"))


def card_delinquency_forecast(spark: SparkSession, landing: str) -> DataFrame:
    """Cards and balance per days-past-due bucket over the next twelve months if past movements continue."""
    return rp.card_delinquency_forecast(_table(spark, landing, "credit_card_balance"))


def default_rate_by_risk_level(spark: SparkSession, landing: str) -> DataFrame:
    """Observed default rate per rule-based risk level."""
    return rp.default_rate_by_risk_level(_risk_assessment(relations(spark, landing).features()))


def default_rate_by_score_band(spark: SparkSession, landing: str) -> DataFrame:
    """Observed default rate per external score band."""
    return rp.default_rate_by_score_band(relations(spark, landing).features())


def latest_card_month(spark: SparkSession, landing: str) -> DataFrame:
    """Newest monthly snapshot of every card."""
    rel = relations(spark, landing, keep=("_loaded_at",))
    return rp.latest_card_month(rel["stg_credit_card_balance"])


def bureau_exposure_rollup(spark: SparkSession, landing: str) -> DataFrame:
    """External credit exposure by type and status with subtotals and a total."""
    return rp.bureau_exposure_rollup(relations(spark, landing)["int_bureau_metrics"])


def approval_trend_by_decision_month(spark: SparkSession, landing: str) -> DataFrame:
    """Approvals and refusals of earlier applications per 30-day period."""
    return rp.approval_trend_by_decision_month(relations(spark, landing)["stg_previous_applications"])


def column_null_profile(spark: SparkSession, landing: str) -> DataFrame:
    """Row, NULL and distinct-value counts of every landing column."""
    return rp.column_null_profile(_landing(spark, landing))


def label_spelling_variants(spark: SparkSession, landing: str) -> DataFrame:
    """Category labels that differ only in case or surrounding white space."""
    return rp.label_spelling_variants(_landing(spark, landing))


def applicant_history_coverage(spark: SparkSession, landing: str) -> DataFrame:
    """Applicants with bureau, earlier-application and card history, per combination."""
    return rp.applicant_history_coverage(_landing(spark, landing))


def risk_score_auc(spark: SparkSession, landing: str) -> DataFrame:
    """Area under the ROC curve of the rule-based risk score."""
    return rp.risk_score_auc(_risk_assessment(relations(spark, landing).features()))


def risk_level_cutoff_sweep(spark: SparkSession, landing: str) -> DataFrame:
    """Approved volume and default rate when declining at each score cutoff."""
    return rp.risk_level_cutoff_sweep(_risk_assessment(relations(spark, landing).features()))


def risk_mix_by_load_day(spark: SparkSession, landing: str) -> DataFrame:
    """Risk score mix of applications by landing date, to spot drift between batches."""
    rel = relations(spark, landing, keep=("_loaded_at",))
    return rp.risk_mix_by_load_day(dec.assess(rel.features(carry=("_loaded_at",))))


def feature_drift_by_load_week(spark: SparkSession, landing: str) -> DataFrame:
    """Population stability of score bands, risk levels and tiers per landing week."""
    rel = relations(spark, landing, keep=("_loaded_at",))
    return rp.feature_drift_by_load_week(dec.assess(rel.features(carry=("_loaded_at",))))


def risk_flag_prevalence(spark: SparkSession, landing: str) -> DataFrame:
    """How often each flag fires and the default rate with and without it."""
    return rp.risk_flag_prevalence(_risk_assessment(relations(spark, landing).features()))


def risk_assessment_by_segment(spark: SparkSession, landing: str) -> DataFrame:
    """Risk mix and default rate per income type and contract type."""
    return rp.risk_by_segment(assessed(spark, landing))


def recommendation_counts(spark: SparkSession, landing: str) -> DataFrame:
    """Applications per pair of primary and secondary recommendations."""
    return rp.recommendation_counts(assessed(spark, landing))


def wellness_by_segment(spark: SparkSession, landing: str) -> DataFrame:
    """Wellness score by income tier and creditworthiness tier."""
    return rp.wellness_by_segment(assessed(spark, landing))


def _application_dates(spark: SparkSession, landing: str) -> DataFrame:
    return spark.read.parquet(table_path(landing, "application_dates"))


def portfolio_by_calendar_month(spark: SparkSession, landing: str) -> DataFrame:
    """Applications decided, external credits opened and card balances per calendar month."""
    tables = _landing(spark, landing)
    return calendar.portfolio_by_calendar_month(
        tables["application_train"], _application_dates(spark, landing), tables["bureau"],
        tables["credit_card_balance"])


def card_vintage_delinquency(spark: SparkSession, landing: str) -> DataFrame:
    """Share of the cards opened in each quarter that had fallen behind by each month of age."""
    return calendar.card_vintage_delinquency(_table(spark, landing, "credit_card_balance"),
                                             _application_dates(spark, landing))


def income_drop_stress_test(spark: SparkSession, landing: str, drop: float = 0.2) -> DataFrame:
    """How applications and credit move between risk levels if all incomes fall by a share."""
    _utc(spark)
    tables = scan_all(spark, landing)
    carried = ("__row", "__stressed")
    tables["application_train"] = rp.with_stressed_incomes(tables["application_train"], drop)
    rel = layers.processing_relations(tables, keep=carried)
    # Only applications carry the two columns; the other tables are staged as usual.
    usual = layers.load_relations(spark, landing)
    for name in ("int_bureau_aggregated", "int_previous_applications_aggregated", "int_credit_card_aggregated"):
        rel.frames[name] = usual[name]
    return rp.risk_level_moves(dec.assess(rel.features(carry=carried)))


def approx_distinct_applicants_by_source(spark: SparkSession, landing: str) -> DataFrame:
    """Estimated distinct applicants per landing table (exact up to 65,536)."""
    return rp.approx_distinct_applicants(_landing(spark, landing))


def approx_feature_quantiles(spark: SparkSession, landing: str) -> DataFrame:
    """Approximate deciles and quartiles of key features."""
    return rp.approx_feature_quantiles(relations(spark, landing).features())


def approx_heavy_card_applicants(spark: SparkSession, landing: str) -> DataFrame:
    """Applicants owning a large share of card-month rows, to detect skew."""
    return rp.heavy_card_applicants(_table(spark, landing, "credit_card_balance"))


# --- storage, layers and merges ------------------------------------------------

def ingest_landing_tables(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """Land the four raw tables of a folder in place of the earlier landing tables; report what was written."""
    return ingest(spark, landing, root or store_dir(spark, "landing"))


def build_all_layers(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """Rebuild every layer, store the three marts in place of the earlier ones and report their sizes."""
    _utc(spark)
    return layers.build_all_layers(spark, landing, root or store_dir(spark, "marts"))


def rebuild_one_layer(spark: SparkSession, landing: str, layer: str = "intermediate",
                      root: str | None = None) -> DataFrame:
    """Recompute one layer (staging, intermediate or marts) and report its relations."""
    _utc(spark)
    return layers.rebuild_layer(spark, landing, root or store_dir(spark, "marts"), layer)


def resume_build_after_stop(spark: SparkSession, landing: str) -> DataFrame:
    """Stop a build after its first mart, then restart it with the same build id."""
    root = run_dir(spark, "marts")
    build_id = new_build_id()
    layers.build_all_layers(spark, landing, root, build_id,
                            stop_after="fct_loan_application_features").collect()
    return layers.build_all_layers(spark, landing, root, build_id)


def publish_processing_views(spark: SparkSession, landing: str) -> DataFrame:
    """Register the ten processing relations as views; report their column counts."""
    rel = relations(spark, landing)
    layers.publish_views(rel)
    names = layers.STAGING + layers.INTERMEDIATE
    return spark.createDataFrame([(n, len(spark.table(n).columns)) for n in names],
                                 "relation_name string, column_count bigint")


def upsert_applications_by_load(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """Merge the landed application rows into the current-state table stored at ``root``."""
    store = TableStore(spark, root or run_dir(spark, "current_state"))
    path = upsert(spark, store, _table(spark, landing, "application_train"))
    return spark.read.parquet(path).select("SK_ID_CURR", "TARGET", "AMT_INCOME_TOTAL",
                                           "AMT_ANNUITY", "_loaded_at")


def application_version_history(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """Every landed version of each application with the period in which it was valid, stored and read back."""
    store = TableStore(spark, root or store_dir(spark, "version_history"))
    path = store.write(version_history(_table(spark, landing, "application_train")), "application_versions",
                       new_build_id())
    return spark.read.parquet(path).select("SK_ID_CURR", "valid_from", "valid_to", "TARGET", "AMT_INCOME_TOTAL",
                                           "AMT_ANNUITY")


def quality_gated_build(spark: SparkSession, landing: str, checks: tuple[str, ...] = gated.RULES,
                        root: str | None = None, rejected: str | None = None) -> DataFrame:
    """Set rows that break the quality rules aside, with reasons, and build the marts from the others."""
    store = TableStore(spark, root or store_dir(spark, "gated_marts"))
    path = gated.gated_build(spark, _landing(spark, landing), store, rejected or f"{store.root}/rejected", checks)
    return dec.assess(spark.read.parquet(path)).select(
        "user_id", F.col("target").alias("loan_defaulted"), "total_risk_score", "risk_level",
        "financial_wellness_score", "primary_recommendation")


def refresh_marts_with_new_loads(spark: SparkSession, landing: str, cutoff: str | None = None,
                                 root: str | None = None) -> DataFrame:
    """Bring the marts up to date with the loads after a cutoff, and list the applicants whose risk changed.

    The state as of the cutoff is built in a folder of this run. Readers of the
    marts see each of them change once, from what was there to the final one.
    """
    tables = _landing(spark, landing)
    if cutoff:
        since = F.lit(cutoff).cast("timestamp")
    else:
        loads = [row["max_loaded_at"] for row in dq.source_freshness(tables, F.current_timestamp()).collect()]
        newest = max(filter(None, loads), default=datetime(1970, 1, 1))  # without any rows every moment will do
        since = F.lit(newest) - F.expr("INTERVAL 30 DAYS")
    store = TableStore(spark, root or store_dir(spark, "refreshed_marts"))
    earlier = layers.processing_relations({name: rows.where(F.col("_loaded_at") <= since)
                                           for name, rows in tables.items()})
    before = layers.build_marts(earlier, TableStore(spark, run_dir(spark, "marts_before")),
                                stop_after="fct_loan_risk_assessment")
    features = gated.refresh_features(tables, spark.read.parquet(before["fct_loan_application_features"]), since)
    after = layers.build_marts_from(features, store)
    return rp.changed_scores(spark.read.parquet(before["fct_loan_risk_assessment"]),
                             spark.read.parquet(after["fct_loan_risk_assessment"]))


def purge_expired_applicants(spark: SparkSession, landing: str, as_of: str | None = None, keep_months: int = 48,
                             root: str | None = None) -> DataFrame:
    """Store landing tables and marts without the applicants whose retention period has ended, and report what went.

    Each purge writes to a folder of its own, so no older version with removed rows lies beside its results.
    """
    dates = _application_dates(spark, landing)
    store = TableStore(spark, root or run_dir(spark, "purged"))
    return retention.purge({**_landing(spark, landing), retention.DATES: dates},
                           retention.expired_applicants(dates, as_of, keep_months), store, new_build_id())


def quality_failure_rows(spark: SparkSession, landing: str, checks: tuple[str, ...] | None = None,
                         root: str | None = None) -> DataFrame:
    """Offending rows of every failing check, stored one folder per check and read back."""
    rel = relations(spark, landing)
    rows = dq.failing_rows(rel.landing, rel["stg_applications"], rel["stg_bureau"], checks)
    store = TableStore(spark, root or store_dir(spark, "quality_failures"))
    path = store.write(rows, "quality_failures", new_build_id(), partition_by=["check_name"])
    return dq.read_failing_rows(spark, path).select("check_name", "offending_value", "record_count")


# --- continuous jobs -----------------------------------------------------------------

def stream_card_rollup(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """The card rollup maintained continuously as balance rows arrive."""
    return streams.stream_card_rollup(spark, landing, root or run_dir(spark, "stream_card_rollup"))


def stream_bureau_rollup(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """The bureau rollup maintained continuously as external credits arrive."""
    return streams.stream_bureau_rollup(spark, landing, root or run_dir(spark, "stream_bureau_rollup"))


def stream_previous_application_rollup(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """The earlier-application rollup maintained continuously."""
    return streams.stream_previous_application_rollup(
        spark, landing, root or run_dir(spark, "stream_previous_rollup"))


def stream_freshness_monitor(spark: SparkSession, landing: str, as_of: str | None = None,
                             root: str | None = None) -> DataFrame:
    """Newest load time of each landing table, tracked continuously and graded."""
    _utc(spark)
    return streams.stream_freshness_monitor(spark, landing, root or run_dir(spark, "stream_freshness"),
                                            _as_of(as_of))


def stream_new_application_risk(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """Arriving applications scored once against the stored history."""
    return streams.stream_new_application_risk(spark, landing, root or run_dir(spark, "stream_risk"))


def stream_quality_alerts(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """The fourteen quality checks kept current over arriving landing rows."""
    return streams.stream_quality_alerts(spark, landing, root or run_dir(spark, "stream_quality"))


# --- evidence for models and advisors ---------------------------------------------------

def features_as_known_at_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Features and risk of each application as its history stood on the day it was landed."""
    rel = relations(spark, landing, keep=("_loaded_at",))
    return _features_as_known(rel["int_application_metrics"], rel["int_bureau_metrics"],
                              rel["stg_previous_applications"], rel["int_credit_card_metrics"])


def feature_weight_of_evidence(spark: SparkSession, landing: str) -> DataFrame:
    """Weight of evidence per bin, and information value, of every feature."""
    return _weight_of_evidence(relations(spark, landing).features())


def similar_applicant_default_rate(spark: SparkSession, landing: str) -> DataFrame:
    """Default rate among the 100 most similar other applicants."""
    return _similar_applicants(relations(spark, landing)["int_application_metrics"])


def time_to_card_delinquency(spark: SparkSession, landing: str) -> DataFrame:
    """Share of cards still out of serious delinquency by age and external score band."""
    return _time_to_delinquency(_table(spark, landing, "credit_card_balance"),
                                relations(spark, landing)["int_application_metrics"])


def cheapest_way_to_lower_risk(spark: SparkSession, landing: str) -> DataFrame:
    """Smallest credit cut and debt repayment that bring each risky application to a lower level."""
    return _cheapest_way(relations(spark, landing).features())


def peak_external_debt(spark: SparkSession, landing: str) -> DataFrame:
    """Most external credits and credit money that each applicant had open at once."""
    return _peak_debt(_table(spark, landing, "bureau"))


def implied_interest_rates(spark: SparkSession, landing: str) -> DataFrame:
    """Yearly interest rate that each earlier loan really cost."""
    return _implied_rates(_table(spark, landing, "previous_application"))


def risk_shift_dates(spark: SparkSession, landing: str, factor: float = 3.0) -> DataFrame:
    """Periods of steady risk per income type; a new one starts where risk changed for good."""
    scored = with_risk(relations(spark, landing).features()).select("user_id", "income_type", "total_risk_score")
    dates = calendar.application_dates(_application_dates(spark, landing))
    dated = scored.join(dates, F.col("user_id") == F.col("application"))
    return _risk_shift_dates(dated.withColumn("date", F.col("APPLICATION_DATE")), factor)


def portfolio_loss_distribution(spark: SparkSession, landing: str, correlation: float = CORRELATION) -> DataFrame:
    """Expected loss of all current loans, and the loss not exceeded at five levels of confidence."""
    carried = ("copies", "newest")
    rel = relations(spark, landing)
    applications = layers.processing_relations(
        {"application_train": with_copies(rel.table("application_train"))}, keep=carried)
    rel.frames["int_application_metrics"] = applications["int_application_metrics"]
    scored = with_risk(rel.features(carry=carried)).select("risk_level", "target", "credit_amount", *carried)
    path = TableStore(spark, run_dir(spark, "portfolio_loss")).write(scored, "scored_loans", "current")
    loans = loans_at_risk(spark.read.parquet(path))
    return loss_distribution(spark, loans, correlation)


# --- model ----------------------------------------------------------------------------

def default_probability_model(spark: SparkSession, landing: str) -> DataFrame:
    """Fit the default model on the feature mart, store model and scores, return the scores."""
    root = run_dir(spark, "default_model")
    store = TableStore(spark, root)
    features_path = store.write(relations(spark, landing).features(), "features", "current")
    features = spark.read.parquet(features_path)
    model = scoring.fit_default_model(features)
    model.write().save(f"{root}/model")
    path = store.write(scoring.score_applications(model, features), "default_scores", "current")
    return spark.read.parquet(path)


def default_probability_calibration(spark: SparkSession, landing: str) -> DataFrame:
    """Default rate per decile of the model's probability on held-out applications."""
    root = run_dir(spark, "default_calibration")
    store = TableStore(spark, root)
    features = spark.read.parquet(store.write(relations(spark, landing).features(), "features",
                                              "current"))
    model = scoring.fit_default_model(features)
    scores = spark.read.parquet(store.write(
        scoring.score_applications(model, features, keep=("target",)), "default_scores", "current"))
    return scoring.calibration_by_decile(scores)
