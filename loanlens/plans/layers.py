"""The layered build: staging and intermediate relations, then three stored marts.

Staging and intermediate relations are lazy DataFrames (optionally exposed
as temporary views); only the marts are stored. The feature mart is written
first and read back for the risk and decision-guide marts, so the rollups
and joins run once, and the two downstream marts read a columnar table
instead of recomputing the whole chain.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.operators.decisions import decision_guide
from loanlens.operators.features import application_features
from loanlens.operators.metrics import application_metrics, bureau_metrics, card_metrics
from loanlens.operators.risk import risk_assessment
from loanlens.operators.rollups import bureau_rollup, card_rollup, previous_application_rollup
from loanlens.operators.staging import (
    stage_applications,
    stage_bureau,
    stage_card_balances,
    stage_previous_applications,
)
from loanlens.plans.storage import TableStore, new_build_id
from loanlens.policy import DEFAULT_POLICY, Policy
from loanlens.sources.landing import scan_source
from loanlens.sources.schemas import APPLICATIONS, BUREAU, CARD_BALANCES, PREVIOUS

STAGING = ("stg_applications", "stg_bureau", "stg_previous_applications",
           "stg_credit_card_balance")
INTERMEDIATE = ("int_application_metrics", "int_bureau_metrics", "int_credit_card_metrics",
                "int_bureau_aggregated", "int_previous_applications_aggregated",
                "int_credit_card_aggregated")
MARTS = ("fct_loan_application_features", "fct_loan_risk_assessment", "fct_loan_decision_guide")
LAYERS = {"staging": STAGING, "intermediate": INTERMEDIATE, "marts": MARTS}


class Relations:
    """The ten processing relations over one set of landing tables, built on first use.

    PySpark analyses every DataFrame as it is defined, so building only the
    relations a job asks for keeps planning time proportional to the job.
    """

    def __init__(self, landing: dict[str, DataFrame] | Callable[[str], DataFrame],
                 run_ts: Column | None = None, keep: tuple[str, ...] = ()):
        self._landing_source = landing
        self._landing: dict[str, DataFrame] = {}
        self.run_ts = run_ts
        self.keep = keep
        self.frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """A landing table, scanned on first use."""
        if name not in self._landing:
            src = self._landing_source
            self._landing[name] = src[name] if isinstance(src, dict) else src(name)
        return self._landing[name]

    @property
    def landing(self) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in (APPLICATIONS, BUREAU, PREVIOUS, CARD_BALANCES)}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.frames:
            self.frames[name] = self._build(name)
        return self.frames[name]

    def _build(self, name: str) -> DataFrame:
        ts, keep = self.run_ts, self.keep
        builders = {
            "stg_applications": lambda: stage_applications(self.table(APPLICATIONS), ts, keep=keep),
            "stg_bureau": lambda: stage_bureau(self.table(BUREAU), ts, keep=keep),
            "stg_previous_applications":
                lambda: stage_previous_applications(self.table(PREVIOUS), ts, keep=keep),
            "stg_credit_card_balance":
                lambda: stage_card_balances(self.table(CARD_BALANCES), ts, keep=keep),
            "int_application_metrics": lambda: application_metrics(self["stg_applications"], ts),
            "int_bureau_metrics": lambda: bureau_metrics(self["stg_bureau"], ts),
            "int_credit_card_metrics": lambda: card_metrics(self["stg_credit_card_balance"], ts),
            "int_bureau_aggregated": lambda: bureau_rollup(self["int_bureau_metrics"], ts),
            "int_previous_applications_aggregated":
                lambda: previous_application_rollup(self["stg_previous_applications"], ts),
            "int_credit_card_aggregated": lambda: card_rollup(self["int_credit_card_metrics"], ts),
        }
        if name not in builders:
            raise KeyError(f"unknown relation {name!r}")
        return builders[name]()

    def features(self, run_ts: Column | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
        return application_features(self["int_application_metrics"],
                                    self["int_bureau_aggregated"],
                                    self["int_previous_applications_aggregated"],
                                    self["int_credit_card_aggregated"], run_ts, carry)


def processing_relations(landing: dict[str, DataFrame], run_ts: Column | None = None,
                         keep: tuple[str, ...] = ()) -> Relations:
    """The staging and intermediate relations over the given landing frames.

    ``keep`` names landing columns (such as ``_loaded_at``) to carry through
    staging for reports that need them; the standard relations keep none.
    """
    return Relations(landing, run_ts, keep)


def load_relations(spark: SparkSession, landing_location: str, run_ts: Column | None = None,
                   keep: tuple[str, ...] = ()) -> Relations:
    return Relations(lambda table: scan_source(spark, landing_location, table), run_ts, keep)


def publish_views(relations: Relations, names: tuple[str, ...] = STAGING + INTERMEDIATE) -> None:
    """Expose processing relations to SQL by name; no rows are stored."""
    for name in names:
        relations[name].createOrReplaceTempView(name)


def relation_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """Row and column count of each relation, computed in a single job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("relation_name"), "row_count",
                       F.lit(len(df.columns)).cast("bigint").alias("column_count"))
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_marts(relations: Relations, store: TableStore, build_id: str | None = None,
                policy: Policy = DEFAULT_POLICY, stop_after: str | None = None) -> dict[str, str]:
    """Store the three marts of one build; return their published paths.

    A mart already published for ``build_id`` is not rebuilt, so calling
    again with the id of a build that stopped part-way resumes it. With
    ``stop_after`` the build ends after publishing that mart (used to stage a
    partial build).
    """
    build_id = build_id or new_build_id()
    paths: dict[str, str] = {}

    def publish(name: str, make) -> None:
        existing = store.published_path(name, build_id)
        paths[name] = existing if existing else store.write(make(), name, build_id)

    publish("fct_loan_application_features", lambda: relations.features())
    if stop_after == "fct_loan_application_features":
        return paths
    spark = store.spark
    features = spark.read.parquet(paths["fct_loan_application_features"])
    publish("fct_loan_risk_assessment", lambda: risk_assessment(features, policy))
    if stop_after == "fct_loan_risk_assessment":
        return paths
    risk = spark.read.parquet(paths["fct_loan_risk_assessment"])
    publish("fct_loan_decision_guide", lambda: decision_guide(features, risk, policy))
    return paths


def build_marts_from(features: DataFrame, store: TableStore, policy: Policy = DEFAULT_POLICY) -> dict[str, str]:
    """Store the three marts of a new build over feature rows that are at hand; return their paths."""
    class Given(Relations):
        def features(self, *_: object) -> DataFrame:
            return features

    return build_marts(Given({}), store, policy=policy)


def write_marts(frames: dict[str, DataFrame], store: TableStore,
                build_id: str | None = None) -> dict[str, str]:
    """Store each frame as a published table, replacing what readers see; return the paths."""
    build_id = build_id or new_build_id()
    return {name: store.write(df, name, build_id) for name, df in frames.items()}


def mart_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    frames = {name: spark.read.parquet(path) for name, path in paths.items()}
    return relation_counts(frames).withColumnRenamed("relation_name", "mart_name")


def build_all_layers(spark: SparkSession, landing_location: str, store_root: str,
                     build_id: str | None = None, policy: Policy = DEFAULT_POLICY,
                     stop_after: str | None = None) -> DataFrame:
    """Rebuild every layer from the landing tables and store the marts.

    Exposes the ten processing relations as views, stores the three marts
    and returns one row per mart: name, row count and column count.
    """
    relations = load_relations(spark, landing_location)
    publish_views(relations)
    store = TableStore(spark, store_root)
    paths = build_marts(relations, store, build_id, policy, stop_after)
    return mart_counts(spark, paths)


def rebuild_layer(spark: SparkSession, landing_location: str, store_root: str,
                  layer: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Recompute one layer from the data upstream of it.

    Staging and intermediate relations are views, so rebuilding them
    re-registers them (upstream views are rebuilt on the fly) and reports
    their sizes; rebuilding the marts stores them. Other layers are left as
    they are.
    """
    if layer not in LAYERS:
        raise ValueError(f"layer must be one of {sorted(LAYERS)}")
    relations = load_relations(spark, landing_location)
    if layer == "marts":
        store = TableStore(spark, store_root)
        paths = build_marts(relations, store, policy=policy)
        return mart_counts(spark, paths).withColumnRenamed("mart_name", "relation_name")
    names = LAYERS[layer]
    publish_views(relations, names)
    return relation_counts({n: relations[n] for n in names})
