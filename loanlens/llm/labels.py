"""Labelled examples for fitting the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST_HASH = 2 ** 63 - 1


def labelled_sample(rows: DataFrame, labels: DataFrame, key: str, label: str,
                    max_rows: int, eligible: Column | None = None) -> DataFrame:
    """Rows whose key has a label, about ``max_rows`` of them at most.

    The sample is drawn by a hash of the key, evenly over all labels, so its
    size is bounded whatever the size of the tables; with fewer labels all are
    used. Keys with a NULL or with contradicting labels are left out. The
    result has the columns of ``rows`` plus ``_label`` (double).
    """
    agreed = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .where(F.lit(True) if eligible is None else eligible)
              .groupBy(F.col(key).alias("_key"))
              .agg(F.min(label).cast("double").alias("_label"), F.max(label).cast("double").alias("_most"))
              .where("_label = _most").drop("_most"))
    share = min(1.0, max_rows / max(agreed.count(), 1))
    chosen = agreed.where(F.xxhash64("_key").bitwiseAND(LARGEST_HASH) <= min(int(share * 2 ** 63), LARGEST_HASH))
    # At most about max_rows pairs of two numbers, so every task may hold them.
    return rows.join(F.broadcast(chosen), rows[key] == chosen["_key"]).drop("_key")
