"""Freshness grading and batch ages at their limits, on rows the test builds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanlens.operators.quality import source_freshness
from loanlens.operators.reports import load_batch_ages
from loanlens.sources.schemas import LANDING_TABLES

AS_OF = dt.datetime(2027, 1, 8, 0, 0, 0)


def _landing(spark, newest: dict):
    out = {}
    for table in LANDING_TABLES:
        rows = [(ts,) for ts in newest.get(table, [])]
        out[table] = spark.createDataFrame(rows, "_loaded_at timestamp")
    return out


def test_freshness_limits(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    day = dt.timedelta(days=1)
    landing = _landing(spark, {
        "application_train": [AS_OF - 7 * day, AS_OF - 40 * day],          # exactly 7 days: pass
        "bureau": [AS_OF - 30 * day],                                      # exactly 30 days: warn
        "previous_application": [AS_OF - 30 * day - dt.timedelta(microseconds=1)],  # error
    })                                                                      # no card rows: error
    got = {r["table_name"]: r for r in
           source_freshness(landing, F.lit(AS_OF).cast("timestamp")).collect()}
    assert got["application_train"]["status"] == "pass"
    assert got["application_train"]["age_seconds"] == 7 * 86400
    assert got["bureau"]["status"] == "warn"
    assert got["previous_application"]["status"] == "error"
    assert got["previous_application"]["age_seconds"] == 30 * 86400
    assert got["credit_card_balance"]["max_loaded_at"] is None
    assert got["credit_card_balance"]["status"] == "error"


def test_batch_ages_count_boundaries_and_sign(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    landing = _landing(spark, {"bureau": [dt.datetime(2026, 12, 31, 23, 59, 59),
                                          dt.datetime(2027, 3, 1, 0, 0, 0)]})
    rows = {r["loaded_at"]: r for r in
            load_batch_ages(landing, F.lit("2027-01-01 00:00:00").cast("timestamp")).collect()}
    before = rows[dt.datetime(2026, 12, 31, 23, 59, 59)]
    assert (before["days_diff"], before["weeks_diff"], before["months_diff"], before["years_diff"]) == (1, 0, 1, 1)
    after = rows[dt.datetime(2027, 3, 1, 0, 0, 0)]
    assert after["days_diff"] == -59 and after["months_diff"] == -2 and after["years_diff"] == 0
