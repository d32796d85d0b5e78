"""Reusable analytics helpers on small rows the test builds, odd rows included."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from loanlens.functions.analytics import (
    date_diff,
    percent_of_total,
    rank_within_group,
    weighted_avg,
    with_rank_within_group,
    with_share_of_group_total,
)


def test_weighted_avg(spark):
    df = spark.createDataFrame([("a", 10.0, 1.0), ("a", 20.0, 3.0), ("b", 10.0, 1.0),
                                ("b", None, 1.0), ("c", 10.0, 1.0), ("c", 20.0, -1.0)],
                               "g string, x double, w double")
    got = {r["g"]: r["v"] for r in df.groupBy("g").agg(weighted_avg("x", "w").alias("v")).collect()}
    assert got == {"a": 17.5, "b": 5.0, "c": None}


def test_date_diff_counts_calendar_boundaries(spark):
    start, end = dt.datetime(2023, 12, 31, 23, 59, 59), dt.datetime(2024, 1, 1, 0, 0, 0)
    df = spark.createDataFrame([(start, end)], "s timestamp, e timestamp")
    parts = ["second", "minute", "hour", "day", "week", "month", "quarter", "year"]
    row = df.select(*[date_diff("s", "e", p).alias(p) for p in parts]).first()
    assert all(row[p] == 1 for p in parts), row
    back = df.select(date_diff("e", "s", "day").alias("d")).first()["d"]
    assert back == -1
    # Sunday to Monday crosses a week start; Monday to Sunday does not.
    sun, mon, next_sun = dt.datetime(2024, 1, 7), dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 14)
    weeks = spark.createDataFrame([(sun, mon), (mon, next_sun)], "s timestamp, e timestamp")
    assert [r[0] for r in weeks.select(date_diff("s", "e", "week")).collect()] == [1, 0]


def test_percent_of_total_both_forms(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", None), ("b", 1.0), ("b", -1.0),
                                (None, 2.0), (None, 2.0)], "g string, x double")
    window = {(r["g"], r["x"], r["s"]) for r in df.select("g", "x", percent_of_total("x", "g").alias("s")).collect()}
    joined = {(r["g"], r["x"], r["s"]) for r in with_share_of_group_total(df, "x", "g", "s").collect()}
    assert window == joined
    assert ("a", 1.0, 0.25) in window and ("a", 3.0, 0.75) in window and ("a", None, None) in window
    assert ("b", 1.0, None) in window and (None, 2.0, 0.5) in window


def test_rank_within_group_both_directions(spark):
    df = spark.createDataFrame([("g", 9.0), ("g", 9.0), ("g", 5.0), ("g", None)], "g string, x double")
    desc = sorted((r["x"] is None, r["x"] or 0, r["r"]) for r in
                  with_rank_within_group(df, "x", "g", "r", "DESC").collect())
    asc = sorted((r["x"] is None, r["x"] or 0, r["r"]) for r in
                 with_rank_within_group(df, "x", "g", "r", "ASC").collect())
    assert [r for *_, r in desc] == [4, 2, 2, 1]
    assert [r for *_, r in asc] == [1, 2, 2, 4]


def test_distributed_rank_matches_window_on_a_hot_group(spark):
    """One group holds most rows, with ties, NULLs and a NULL group."""
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 300)) if rng.random() > 0.05 else None) for _ in range(3000)]
    rows += [(f"k{i % 40}", float(rng.randint(0, 20))) for i in range(400)]
    rows += [(None, float(rng.randint(0, 5))) for _ in range(30)]
    rows += [("hot", float("nan"))] * 5 + [("hot", -0.0), ("hot", 0.0), ("hot", -1e12), ("hot", 1e15)]
    df = spark.createDataFrame(rows, "g string, x double").withColumn("id", F.monotonically_increasing_id())
    for direction in ("DESC", "ASC"):
        expected = {r["id"]: r["r"] for r in
                    df.select("id", rank_within_group("x", "g", direction).alias("r")).collect()}
        got = {r["id"]: r["r"] for r in
               with_rank_within_group(df, "x", "g", "r", direction).collect()}
        assert got == expected


def test_share_matches_window_on_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(-5, 50))) for _ in range(2000)] + \
           [(f"k{i % 7}", float(i)) for i in range(70)]
    df = spark.createDataFrame(rows, "g string, x double").withColumn("id", F.monotonically_increasing_id())
    w = Window.partitionBy("g")
    expected = {r["id"]: r["s"] for r in df.select("id", F.try_divide("x", F.sum("x").over(w)).alias("s")).collect()}
    got = {r["id"]: r["s"] for r in with_share_of_group_total(df, "x", "g", "s").collect()}
    assert got == expected


def test_date_diff_against_python_calendar(spark):
    """Random timestamp pairs (made up for the test) against Python calendar arithmetic."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rng = random.Random(5)
    base = dt.datetime(2019, 1, 1)
    pairs = [(base + dt.timedelta(seconds=rng.randint(0, 10 ** 8)),
              base + dt.timedelta(seconds=rng.randint(0, 10 ** 8))) for _ in range(400)]
    df = spark.createDataFrame(pairs, "s timestamp, e timestamp")
    parts = ["year", "quarter", "month", "week", "day", "hour", "minute"]
    got = df.select("s", "e", *[date_diff("s", "e", p).alias(p) for p in parts]).collect()

    def monday(d):
        return d.date() - dt.timedelta(days=d.weekday())

    def trunc(d, unit):
        return {"hour": d.replace(minute=0, second=0, microsecond=0),
                "minute": d.replace(second=0, microsecond=0)}[unit]

    for r in got:
        s, e = r["s"], r["e"]
        expected = {
            "year": e.year - s.year,
            "quarter": (e.year * 4 + (e.month - 1) // 3) - (s.year * 4 + (s.month - 1) // 3),
            "month": (e.year * 12 + e.month) - (s.year * 12 + s.month),
            "week": (monday(e) - monday(s)).days // 7,
            "day": (e.date() - s.date()).days,
            "hour": int((trunc(e, "hour") - trunc(s, "hour")).total_seconds() // 3600),
            "minute": int((trunc(e, "minute") - trunc(s, "minute")).total_seconds() // 60),
        }
        assert {p: r[p] for p in parts} == expected, (s, e)


def test_running_total_matches_brute_force(spark):
    from loanlens.functions.analytics import with_running_total
    rng = random.Random(9)
    values = {rng.choice([rng.uniform(-1e6, 1e6), rng.uniform(0, 1), float(rng.randint(0, 20))])
              for _ in range(2000)}
    rows = [(v, rng.randint(0, 5)) for v in values] + [(None, 3), (float("nan"), 2)]
    df = spark.createDataFrame(rows, "k double, n long")
    got = {(r["k"] if r["k"] is None or r["k"] == r["k"] else "nan"): r["below"]
           for r in with_running_total(df, "k", "n", "below", buckets=16).collect()}
    finite = [(k, n) for k, n in rows if k is not None and k == k]
    for k, n in finite:
        assert got[k] == sum(m for j, m in finite if j < k)
    assert got["nan"] == sum(m for _, m in finite) and got[None] is None


def test_rank_counts_are_spread_evenly_despite_an_outlier(spark, monkeypatch):
    """One group holds nearly all values and one value is extreme; no task gets much more than the average."""
    from loanlens.functions import analytics
    folder = tempfile.mkdtemp(prefix="rank-")
    monkeypatch.setattr(analytics, "run_dir", lambda *_: folder)
    rows = [("hot", float(i)) for i in range(4000)] + [("hot", 1e18)] + [("small", 1.0)] * 10
    df = spark.createDataFrame(rows, "g string, x double")
    top = with_rank_within_group(df, "x", "g", "r").where("r = 1 AND g = 'hot'").collect()
    assert [r["x"] for r in top] == [1e18]
    sizes = [r["count"] for r in spark.read.parquet(f"{folder}/counts").groupBy("__b").count().collect()]
    assert max(sizes) <= 3 * sum(sizes) / len(sizes)
