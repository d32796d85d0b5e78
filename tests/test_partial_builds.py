"""The gated build, the refresh with new loads and the delinquency forecast."""

from __future__ import annotations

import tempfile
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import AUDIT_COLUMNS, assert_rows_match
from loanlens import jobs
from loanlens.plans.storage import TableStore


def _rows(location, table):
    return pq.read_table(f"{location}/{table}.parquet").to_pylist()


def _accepted(rows, key, broken):
    """Keys whose latest passing rows are identical, with that row."""
    by_key = defaultdict(set)
    for row in rows:
        if not broken(row):
            by_key[row[key]].add(tuple((name, str(value)) for name, value in row.items()) + (("at", row["_loaded_at"]),))
    kept = {}
    for name, versions in by_key.items():
        last = max(dict(v)["at"] for v in versions)
        newest = [v for v in versions if dict(v)["at"] == last]
        if len(newest) == 1:
            kept[name] = dict(newest[0])
    return kept


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_gated_build(spark, request, tables):
    location = request.getfixturevalue(tables)
    root, rejected = tempfile.mkdtemp(prefix="gated-"), tempfile.mkdtemp(prefix="rejected-")
    found = jobs.quality_gated_build(spark, location, root=root, rejected=rejected).collect()
    apps, bureau = _rows(location, "application_train"), _rows(location, "bureau")

    def broken(row):
        amounts = [row[n] for n in ("AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY") if row[n] is not None]
        age = None if row["DAYS_BIRTH"] is None else abs(row["DAYS_BIRTH"]) / 365.25
        return (row["SK_ID_CURR"] is None or row["TARGET"] not in (0, 1) or any(a <= 0 for a in amounts)
                or age is not None and not 18 <= age <= 100)

    expected = _accepted(apps, "SK_ID_CURR", broken)
    assert sorted(r["user_id"] for r in found) == sorted(expected)
    assert {r["user_id"]: str(r["loan_defaulted"]) for r in found} == {k: v["TARGET"] for k, v in expected.items()}
    ids = {row["SK_ID_CURR"] for row in apps} - {None}
    credits = _accepted(bureau, "SK_ID_BUREAU", lambda r: r["SK_ID_BUREAU"] is None or r["SK_ID_CURR"] not in ids)
    counts = Counter(int(row["SK_ID_CURR"]) for row in credits.values())
    features = TableStore(spark, root).read("fct_loan_application_features").select("user_id", "total_bureau_credits")
    assert {r[0]: r[1] for r in features.collect()} == {user: counts[user] for user in expected}
    stored = TableStore(spark, rejected).read("rejected_application_train")
    assert stored.where(F.size("reasons") == 0).count() == 0
    assert {r["SK_ID_CURR"] for r in stored.collect()} >= ids - set(expected)
    assert _rows(location, "application_train") == apps


def test_chosen_rules_only(spark, sf0001):
    rejected = tempfile.mkdtemp(prefix="rejected-")
    found = jobs.quality_gated_build(spark, sf0001, checks=("valid_age",), root=tempfile.mkdtemp(), rejected=rejected)
    stored = TableStore(spark, rejected).read("rejected_application_train")
    assert found.count() + stored.count() == len(_rows(sf0001, "application_train"))
    with pytest.raises(ValueError):
        jobs.quality_gated_build(spark, sf0001, checks=("no such rule",))


@pytest.mark.parametrize("cutoff", [None, "2026-07-01 02:30:00", "2000-01-01 00:00:00"])
def test_refreshed_marts_equal_a_full_build(spark, odd, cutoff):
    root = tempfile.mkdtemp(prefix="refreshed-")
    changes = jobs.refresh_marts_with_new_loads(spark, odd, cutoff=cutoff, root=root).collect()
    got = TableStore(spark, root).read("fct_loan_application_features")
    full = jobs.application_features(spark, odd)
    assert_rows_match(got.columns, [tuple(r) for r in got.collect()], full.columns, [tuple(r) for r in full.collect()],
                      ignore=AUDIT_COLUMNS, close=1e-9)
    assert len(TableStore(spark, root).published_versions("fct_loan_risk_assessment")) == 1
    assert len({r["user_id"] for r in changes}) == len(changes)
    assert all(r["previous_score"] != r["current_score"] for r in changes)
    if cutoff and cutoff.startswith("2000"):
        ids = {row["SK_ID_CURR"] for row in _rows(odd, "application_train")} - {None}
        assert {r["user_id"] for r in changes} == ids and all(r["previous_level"] is None for r in changes)


def test_refresh_of_empty_tables(spark, odd, tmp_path):
    for table in ("application_train", "bureau", "previous_application", "credit_card_balance"):
        pq.write_table(pq.read_table(f"{odd}/{table}.parquet").slice(0, 0), tmp_path / f"{table}.parquet")
    root = tempfile.mkdtemp(prefix="refreshed-")
    assert jobs.refresh_marts_with_new_loads(spark, str(tmp_path), root=root).collect() == []
    assert TableStore(spark, root).read("fct_loan_decision_guide").count() == 0


def test_forecast_by_hand(spark):
    """Two cards stay current, one of three moves to the next bucket (made-up rows)."""
    from loanlens.operators.reports import card_delinquency_forecast
    rows = [(1, -2, 0, 1.0), (1, -1, 0, 10.0), (1, -1, 0, 10.0), (2, -2, 0, 1.0), (2, -1, 0, None),
            (3, -2, 0, 1.0), (3, -1, 20, 30.0), (4, -1, None, 99.0), (None, -1, 0, 99.0), (5, None, 0, 99.0)]
    cards = spark.createDataFrame(rows, "SK_ID_PREV bigint, MONTHS_BALANCE bigint, SK_DPD bigint, AMT_BALANCE double")
    found = {(r["month"], r["bucket"]): (r["expected_cards"], r["expected_balance"])
             for r in card_delinquency_forecast(cards).collect()}
    assert len(found) == 65 and found[0, "current"] == (2, 10) and found[0, "dpd_1_30"] == (1, 30)
    assert found[1, "current"] == pytest.approx((4 / 3, 20 / 3))
    for month in range(13):
        totals = [sum(part) for part in zip(*(value for (m, _), value in found.items() if m == month))]
        assert totals == pytest.approx([3, 40])
