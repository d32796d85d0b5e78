"""Continuous versions of the rollups, freshness monitor, quality checks and scoring.

Every job reads landing tables as file streams and keeps its progress in a
checkpoint folder under ``root``; calling it again with the same ``root``
resumes after the last committed micro-batch. Each job returns the current
result read from what it has stored, so after the whole table has streamed
in it equals the batch job on the same rows.

Running aggregates use Spark's streaming state store (partial aggregation
per micro-batch, then a keyed merge into the state), so a hot applicant
costs one partial row per task. Each micro-batch publishes only the keys it
changed; the current result is each key's latest published row. Exact
distinct counts, which streaming aggregation does not offer, come from groups
of their own per applicant and value, counted when the result is read.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.decisions import assess
from loanlens.operators.features import application_features
from loanlens.operators.metrics import application_metrics, bureau_metrics, card_metrics
from loanlens.operators.quality import count_keys, freshness_status, key_rows, report_from_keys
from loanlens.operators.rollups import (
    BUREAU_DISTINCT_MEASURES,
    PREVIOUS_DISTINCT_MEASURES,
    bureau_rollup_measures,
    card_rollup_measures,
    finish_bureau_rollup,
    finish_card_rollup,
    finish_previous_application_rollup,
    previous_application_rollup_measures,
)
from loanlens.operators.staging import (
    stage_applications,
    stage_bureau,
    stage_card_balances,
    stage_previous_applications,
)
from loanlens.plans.layers import load_relations
from loanlens.plans.storage import TableStore
from loanlens.sources.schemas import LANDING_TABLES, LOADED_AT
from loanlens.streaming.runner import append_to_files, read_current, run_to_store, stream_landing


def _checkpoints(root: str) -> str:
    return f"{root.rstrip('/')}/_checkpoints"


PAIR = ["distinct_measure", "distinct_value"]


def _stream_rollup(spark: SparkSession, root: str, name: str, rows: DataFrame, measures: list[Column],
                   distinct: tuple[tuple[str, str], ...], compact_every: int) -> DataFrame:
    """Per-applicant measures of a stream, and exact distinct counts of the columns in ``distinct``.

    One aggregate holds both: a group per applicant, with no value, for the
    measures, and one per applicant and value to be counted. So every
    micro-batch changes both alike, and each file is read once.
    """
    def pair(out: Column, value: Column) -> Column:
        return F.struct(out.cast("string").alias(PAIR[0]), value.cast("string").alias(PAIR[1]))

    pairs = F.array(pair(F.lit(None), F.lit(None)), *[pair(F.lit(out), F.col(source)) for out, source in distinct])
    keys, store = ["user_id", *PAIR], TableStore(spark, root)
    groups = rows.select("*", F.inline(pairs)).groupBy(*keys).agg(*measures)
    run_to_store(groups, store, name, _checkpoints(root), keys, compact_every)
    current = read_current(store, name, keys)
    counts = (current.where(F.col(PAIR[1]).isNotNull()).groupBy(F.col("user_id").alias("__uid"))
              .agg(*[F.count_if(F.col(PAIR[0]) == out).alias(out) for out, _ in distinct]))
    sums = current.where(F.col(PAIR[0]).isNull()).drop(*PAIR)
    joined = sums.join(counts, sums["user_id"].eqNullSafe(counts["__uid"]), "left")
    return joined.select(*sums.columns, *[F.coalesce(F.col(out), F.lit(0)).cast("bigint").alias(out) for out, _ in distinct])


def stream_card_rollup(spark: SparkSession, location: str, root: str,
                       run_ts: Column | None = None, compact_every: int = 50) -> DataFrame:
    """Per-applicant card rollup maintained as monthly balance rows arrive."""
    cards = card_metrics(stage_card_balances(stream_landing(spark, location, "credit_card_balance")))
    current = _stream_rollup(spark, root, "card_groups", cards, card_rollup_measures(include_distinct=False),
                             (("num_credit_cards", "prev_application_id"),), compact_every)
    return finish_card_rollup(current, run_ts)


def stream_bureau_rollup(spark: SparkSession, location: str, root: str,
                         run_ts: Column | None = None, compact_every: int = 50) -> DataFrame:
    """Per-applicant bureau rollup maintained as external credit rows arrive."""
    bureau = bureau_metrics(stage_bureau(stream_landing(spark, location, "bureau")))
    current = _stream_rollup(spark, root, "bureau_groups", bureau, bureau_rollup_measures(include_distinct=False),
                             BUREAU_DISTINCT_MEASURES, compact_every)
    return finish_bureau_rollup(current, run_ts)


def stream_previous_application_rollup(spark: SparkSession, location: str, root: str,
                                      run_ts: Column | None = None,
                                      compact_every: int = 50) -> DataFrame:
    """Per-applicant earlier-application rollup maintained as earlier applications arrive."""
    prev = stage_previous_applications(stream_landing(spark, location, "previous_application"))
    current = _stream_rollup(spark, root, "previous_groups", prev,
                             previous_application_rollup_measures(include_distinct=False),
                             PREVIOUS_DISTINCT_MEASURES, compact_every)
    return finish_previous_application_rollup(current, run_ts)


def stream_freshness_monitor(spark: SparkSession, location: str, root: str,
                             as_of: Column) -> DataFrame:
    """Newest load time of each landing table, tracked continuously and graded at ``as_of``."""
    store = TableStore(spark, root)
    tables = list(LANDING_TABLES)
    streams = [stream_landing(spark, location, t).select(F.lit(t).alias("table_name"), LOADED_AT)
               for t in tables]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    newest = union.groupBy("table_name").agg(F.max(LOADED_AT).alias("max_loaded_at"))
    run_to_store(newest, store, "freshness_state", _checkpoints(root), ["table_name"])
    known = spark.createDataFrame([(t,) for t in tables], "table_name string")
    current = known.join(read_current(store, "freshness_state", ["table_name"]), "table_name", "left")
    age, status = freshness_status(F.col("max_loaded_at"), as_of)
    return current.select("table_name", "max_loaded_at", age.alias("age_seconds"),
                          status.alias("status"))


def stream_new_application_risk(spark: SparkSession, location: str, root: str) -> DataFrame:
    """Score arriving applications against the stored history, each row once.

    The history rollups are computed in batch and stored, so every micro-batch
    joins the arriving rows to a stored table; later runs use them again until
    history files are added. Scored rows go to Spark's exactly-once file sink.
    """
    history = load_relations(spark, location)
    store = TableStore(spark, root)
    # History files are written once, so their names tell whether the history has changed.
    files = sorted(file for table in ("bureau", "previous_application", "credit_card_balance")
                   for file in history.table(table).inputFiles())
    version = hashlib.sha256("\n".join(files).encode()).hexdigest()
    stored = {name: spark.read.parquet(store.published_path(name, version) or store.write(history[name], name, version))
              for name in ("int_bureau_aggregated", "int_previous_applications_aggregated",
                           "int_credit_card_aggregated")}
    apps = application_metrics(stage_applications(stream_landing(spark, location, "application_train")))
    features = application_features(apps, stored["int_bureau_aggregated"],
                                     stored["int_previous_applications_aggregated"],
                                     stored["int_credit_card_aggregated"])
    scored = assess(features).select(
        "user_id", F.col("target").alias("loan_defaulted"), "total_risk_score", "risk_level",
        "primary_recommendation")
    out = f"{root}/scored_applications"
    append_to_files(scored, out, f"{_checkpoints(root)}/scored_applications")
    return spark.read.parquet(out)


QUALITY_KEYS = ["source", "key"]


def stream_quality_alerts(spark: SparkSession, location: str, root: str) -> DataFrame:
    """The fourteen quality checks kept current over arriving landing rows.

    One keyed streaming aggregate holds the row counts and counter sums per
    key, as for the batch report, which is derived from them. Orphan bureau
    rows are so judged against every application read so far.
    """
    store = TableStore(spark, root)
    rows = key_rows(stage_applications(stream_landing(spark, location, "application_train")),
                    stream_landing(spark, location, "bureau"), stream_landing(spark, location, "previous_application"))
    run_to_store(count_keys(rows), store, "quality_state", _checkpoints(root), QUALITY_KEYS)
    return report_from_keys(read_current(store, "quality_state", QUALITY_KEYS))
