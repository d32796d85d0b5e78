"""Publish-after-write: a failed write never replaces the published table."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from loanlens.plans.storage import TableStore


def test_failed_write_keeps_the_previous_copy(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    first = spark.range(10).withColumn("v", F.col("id") * 2)
    path = store.write(first, "numbers", "b1")
    # Dividing by zero fails at run time under ANSI rules, part-way through the write.
    broken = spark.range(10).withColumn("v", F.lit(1) / (F.col("id") - 5))
    with pytest.raises(Exception):
        store.write(broken, "numbers", "b2")
    assert store.published_path("numbers") == path
    assert sorted(r["v"] for r in store.read("numbers").collect()) == [i * 2 for i in range(10)]
    again = store.write(spark.range(3).withColumn("v", F.col("id")), "numbers", "b2")
    assert store.published_path("numbers") == again
    assert store.read("numbers").count() == 3
    assert set(store.published_versions("numbers")) == {"b1", "b2"}


def test_replayed_build_keeps_one_copy_per_build(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.write(spark.range(4), "t", "000000000001")
    latest = store.write(spark.range(5), "t", "000000000001")
    assert store.published_versions("t") == {"000000000001": latest}
    assert store.read("t", "000000000001").count() == 5
