"""Calendar reports, the income stress test and the version history, recomputed row by row in Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from decision_rules import decisions
from helpers import assert_rows_match
from loanlens import jobs
from loanlens.operators.risk import with_risk


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def tables(request):
    location = request.getfixturevalue(request.param)
    names = ("application_train", "application_dates", "bureau", "credit_card_balance")
    return location, {name: pq.read_table(f"{location}/{name}.parquet").to_pylist() for name in names}


def _compare(frame, expected):
    assert_rows_match(frame.columns, [tuple(r) for r in frame.collect()], frame.columns, expected, ignore=set())


def _dates(rows, name):
    latest = {}
    for row in rows:
        if row["SK_ID_CURR"] is not None and row[name] is not None:
            entry = (row["_loaded_at"], -row[name].toordinal())
            latest[row["SK_ID_CURR"]] = max(latest.get(row["SK_ID_CURR"], entry), entry)
    return {key: dt.date.fromordinal(-day) for key, (_, day) in latest.items()}


def _distinct(rows):
    return [dict(row) for row in {tuple(row.items()) for row in rows}]


def _month(number):
    return dt.date(number // 12, number % 12 + 1, 1)


def test_portfolio(spark, tables):
    location, data = tables
    applied, decided = (_dates(data["application_dates"], n) for n in ("APPLICATION_DATE", "DECISION_DATE"))
    months = defaultdict(lambda: [0, 0, 0, 0, 0.0, 0.0])
    for row in _distinct(data["application_train"]):
        if day := decided.get(row["SK_ID_CURR"]):
            month = months[day.replace(day=1)]
            month[0] += 1
            month[1] += row["TARGET"] in (0, 1)
            month[2] += row["TARGET"] == 1
    for row in _distinct(data["bureau"]):
        if (day := applied.get(row["SK_ID_CURR"])) and row["DAYS_CREDIT"] is not None:
            months[(day + dt.timedelta(days=row["DAYS_CREDIT"])).replace(day=1)][3] += 1
    for row in _distinct(data["credit_card_balance"]):
        if (day := applied.get(row["SK_ID_CURR"])) and row["MONTHS_BALANCE"] is not None:
            month = months[_month(day.year * 12 + day.month - 1 + row["MONTHS_BALANCE"])]
            month[4] += row["AMT_BALANCE"] or 0
            month[5] += (row["AMT_BALANCE"] or 0) if (row["SK_DPD"] or 0) > 0 else 0
    _compare(jobs.portfolio_by_calendar_month(spark, location), [
        (month, n, bad / known if known else None, opened, balance, late)
        for month, (n, known, bad, opened, balance, late) in months.items()])


def test_card_vintages(spark, tables):
    location, data = tables
    applied = _dates(data["application_dates"], "APPLICATION_DATE")
    cards = defaultdict(list)
    for row in data["credit_card_balance"]:
        if None not in (row["SK_ID_PREV"], row["SK_ID_CURR"], row["MONTHS_BALANCE"]) and row["SK_ID_CURR"] in applied:
            cards[row["SK_ID_PREV"], row["SK_ID_CURR"]].append((row["MONTHS_BALANCE"], row["SK_DPD"] or 0))
    cohorts = defaultdict(list)
    for (_, application), rows in cards.items():
        first = min(month for month, _ in rows)
        opened = applied[application].year * 12 + applied[application].month - 1 + first
        cohorts[_month(opened - opened % 3)].append([(month - first, dpd) for month, dpd in rows])
    expected = []
    for quarter, members in cohorts.items():
        for age in {age for rows in members for age, _ in rows}:
            old = [rows for rows in members if max(a for a, _ in rows) >= age]
            late = [sum(any(a <= age and dpd > limit for a, dpd in rows) for rows in old) for limit in (30, 90)]
            expected.append((quarter, age, len(old), late[0] / len(old), late[1] / len(old)))
    _compare(jobs.card_vintage_delinquency(spark, location), expected)


def test_income_stress(spark, tables):
    location, data = tables
    moves = jobs.income_drop_stress_test(spark, location).collect()
    order = ("low", "medium", "high")
    assert sum(row["applications"] for row in moves) == len(data["application_train"])
    assert all(order.index(row["stressed_level"]) >= order.index(row["base_level"]) for row in moves)
    same = jobs.income_drop_stress_test(spark, location, drop=0.0).collect()
    assert all(row["base_level"] == row["stressed_level"] for row in same)
    rows = [{**row.asDict(), **decisions(row)} for row in with_risk(jobs.application_features(spark, location)).collect()]
    for row in same:
        own = [r for r in rows if r["risk_level"] == row["base_level"]]
        assert row["applications"] == len(own)
        assert row["stressed_max_loan"] == pytest.approx(sum(r["recommended_max_loan"] or 0 for r in own))


def test_version_history(spark, tables):
    location, data = tables
    landed = defaultdict(lambda: defaultdict(set))
    for row in data["application_train"]:
        if row["SK_ID_CURR"] is not None:
            content = tuple((k, str(v)) for k, v in row.items() if k != "_loaded_at")
            landed[row["SK_ID_CURR"]][row["_loaded_at"]].add((content, row["TARGET"], row["AMT_INCOME_TOTAL"],
                                                             row["AMT_ANNUITY"]))
    expected = []
    for key, loads in landed.items():
        times = sorted(loads)
        for at, time in enumerate(times):
            for version in loads[time]:
                if at and version in loads[times[at - 1]]:
                    continue
                end = at
                while end + 1 < len(times) and version in loads[times[end + 1]]:
                    end += 1
                expected.append((key, time, times[end + 1] if end + 1 < len(times) else None, *version[1:]))
    _compare(jobs.application_version_history(spark, location), expected)


def test_content_that_returns_is_a_new_version(spark):
    from loanlens.operators.version_history import version_history
    day = [dt.datetime(2026, 7, n) for n in range(1, 6)]
    rows = [(1, "a", day[0]), (1, "a", day[1]), (1, "b", day[2]), (1, "a", day[3]), (1, "a", day[3]), (None, "a", day[4])]
    found = version_history(spark.createDataFrame(rows, "SK_ID_CURR bigint, x string, _loaded_at timestamp")).collect()
    assert sorted((r["x"], r["valid_from"], r["valid_to"]) for r in found if r["valid_to"]) == [
        ("a", day[0], day[2]), ("b", day[2], day[3])]
    assert [(r["x"], r["valid_from"]) for r in found if not r["valid_to"]] == [("a", day[3])]
