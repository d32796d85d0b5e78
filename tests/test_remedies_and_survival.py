"""Card survival, the cheapest way to a lower risk level and debt peaks against plain computations."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from decision_rules import risks
from helpers import assert_rows_match
from loanlens import jobs
from loanlens.operators.card_survival import time_to_card_delinquency


def test_survival_by_hand(spark):
    """Five made-up cards of one applicant: ends at ages 0, 1, 1 (late), 2 (late) and 3."""
    months = {1: [(-5, 0)], 2: [(-5, 0), (-4, 90)], 3: [(-9, 0), (-8, 91), (-7, 0)], 4: [(-3, 0), (-1, 200)],
              5: [(-4, None), (-1, 0), (-1, 0), (None, 500)]}
    rows = [(card, 7, month, late) for card, seen in months.items() for month, late in seen] + [(None, 7, -1, 0), (6, 8, -1, 0)]
    cards = spark.createDataFrame(rows, "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE bigint, SK_DPD bigint")
    scores = spark.createDataFrame([(7, 0.9), (7, 0.3), (7, None), (None, 0.1)], "user_id bigint, ext_source_avg double")
    found = sorted(tuple(row) for row in time_to_card_delinquency(cards, scores).collect())
    assert [row[:4] for row in found] == [("low", 0, 5, 0), ("low", 1, 4, 1), ("low", 2, 2, 1), ("low", 3, 1, 0), ("none", 0, 1, 0)]
    assert [row[4] for row in found] == pytest.approx([1, 0.75, 0.375, 0.375, 1])


def _changed(row: dict, cut: float, repaid: float) -> dict:
    """Features after borrowing less and repaying debt elsewhere."""
    left = 1 - cut / row["credit_amount"] if row["credit_amount"] else 1
    debt, own = row["total_bureau_debt"], row["bureau_debt_ratio"]

    def scaled(ratio, share):
        return None if ratio is None else ratio * share

    return {**row, "income_burden_ratio": scaled(row["income_burden_ratio"], left),
            "credit_to_income_ratio": scaled(row["credit_to_income_ratio"], left),
            "bureau_debt_ratio": scaled(own, 1 - repaid / debt) if debt else own}


def test_cheapest_way_by_trying_limits(spark, sf001):
    """All ways to end just below any of the limits, for every application."""
    order, expected = ("low", "medium", "high"), []
    for row in (r.asDict() for r in jobs.application_features(spark, sf001).collect()):
        level = risks(row)["risk_level"]
        if level == "low":
            continue
        credit, debt = row["credit_amount"] or 0, row["total_bureau_debt"] or 0
        cuts = [0.0] + [credit * (1 - limit / row[name]) for name, limit in
                        (("income_burden_ratio", 0.4), ("credit_to_income_ratio", 10)) if row[name] and row[name] > limit]
        repayments = [0.0] + [debt * (1 - 0.8 / owed) for owed in [row["bureau_debt_ratio"]] if owed > 0.8]
        ways = []
        for cut in cuts:
            for repaid in repayments:
                new = risks(_changed(row, cut * (1 + 1e-9), repaid * (1 + 1e-9)))["risk_level"]
                if order.index(new) < order.index(level):
                    ways.append((cut + repaid, cut, repaid, new))
        total, cut, repaid, new = min(ways, default=(None,) * 4)
        expected.append((row["user_id"], level, cut, repaid, total, new))
    found = jobs.cheapest_way_to_lower_risk(spark, sf001)
    assert_rows_match(found.columns, [tuple(row) for row in found.collect()], found.columns, expected)
    assert any(row[2] for row in expected) and any(row[3] for row in expected)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_debt_peaks_day_by_day(spark, request, tables):
    location, credits = request.getfixturevalue(tables), defaultdict(list)
    for row in {tuple(row.items()) for row in pq.read_table(f"{location}/bureau.parquet").to_pylist()}:
        row = dict(row)
        if None not in (row["SK_ID_CURR"], row["DAYS_CREDIT"]) and row["DAYS_CREDIT"] <= 0:
            last = 0 if row["DAYS_ENDDATE_FACT"] is None else row["DAYS_ENDDATE_FACT"]
            credits[row["SK_ID_CURR"]].append((row["DAYS_CREDIT"], max(last, row["DAYS_CREDIT"]), row["AMT_CREDIT_SUM"] or 0))
    expected = []
    for user, own in credits.items():
        days = {day: [amount for first, last, amount in own if first <= day <= last] for day in {credit[0] for credit in own}}
        # Amounts can also peak when a credit with a negative amount ends.
        ends = {last + 1 for _, last, _ in own if last < 0} - days.keys()
        open_after = [[a for first, last, a in own if first <= day <= last] for day in ends]
        most = max(map(len, days.values()))
        expected.append((user, most, min(day for day, open_on in days.items() if len(open_on) == most),
                         max(sum(open_on) for open_on in [*days.values(), *open_after] if open_on)))
    found = jobs.peak_external_debt(spark, location)
    assert_rows_match(found.columns, [tuple(row) for row in found.collect()], found.columns, expected)
