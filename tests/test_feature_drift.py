"""Feature drift per landing week against a plain recomputation over every category."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from decision_rules import decisions
from helpers import assert_rows_match
from loanlens import jobs
from loanlens.operators.risk import with_risk

FEATURES = ("external_score_band", "risk_level", "income_tier", "debt_burden_level",
            "creditworthiness_tier")
FLOOR = 1e-4


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_feature_drift_by_load_week(spark, request, tables):
    location = request.getfixturevalue(tables)
    features = jobs.relations(spark, location, keep=("_loaded_at",)).features(carry=("_loaded_at",))
    weeks = defaultdict(list)
    for row in with_risk(features).withColumn("day", features["_loaded_at"].cast("date")).collect():
        monday = row["day"] - dt.timedelta(days=row["day"].weekday())
        weeks[monday].append({**row.asDict(), **decisions(row)})
    expected = []
    for name in FEATURES:
        shares = {week: {c: n / len(rows) for c, n in Counter(r[name] for r in rows).items()}
                  for week, rows in weeks.items()}
        first = shares[min(weeks)]
        for week, own in shares.items():
            pairs = [(max(own.get(c, 0), FLOOR), max(first.get(c, 0), FLOOR)) for c in {*own, *first}]
            expected.append((name, week.isoformat(), len(weeks[week]), sum((p - q) * math.log(p / q) for p, q in pairs)))
    found = jobs.feature_drift_by_load_week(spark, location)
    assert_rows_match(found.columns, [tuple(r) for r in found.collect()], found.columns, expected, close=1e-9)
