"""Current-state application table: merge landed batches, the latest load wins.

A merge keeps, per non-NULL application id, the row with the largest
``_loaded_at`` (ties broken by the rest of the row, so the choice is
repeatable). Keeping the maximum is associative, commutative and idempotent,
so applying batches one at a time in load order, all at once, or one batch
twice all give the same table. Each merge reads the published table and
publishes a new version beside it; the table being read is never
overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.plans.storage import TableStore, new_build_id
from loanlens.sources.schemas import LOADED_AT

KEY = "SK_ID_CURR"
CURRENT_TABLE = "applications_current"


def latest_by_key(rows: DataFrame, key: str = KEY) -> DataFrame:
    """One row per non-NULL key: the one with the latest load time.

    A single ``max`` over a struct that leads with the load time; it is
    aggregated map-side, so a key with many versions costs one partial row
    per task.
    """
    others = [c for c in rows.columns if c != LOADED_AT]
    best = F.max(F.struct(F.col(LOADED_AT), *[F.col(f"`{c}`") for c in others])).alias("__best")
    picked = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key")).agg(best)
    return picked.select(*[F.col(f"__best.`{c}`").alias(c) for c in rows.columns])


def merge_batches(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch if current is None else current.unionByName(batch)
    return latest_by_key(rows)


def upsert(spark: SparkSession, store: TableStore, batch: DataFrame) -> str:
    """Merge ``batch`` into the stored current-state table; return the new version's path."""
    existing = store.published_path(CURRENT_TABLE)
    current = spark.read.parquet(existing) if existing else None
    return store.write(merge_batches(current, batch), CURRENT_TABLE, new_build_id())
