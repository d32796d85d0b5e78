"""Every rule threshold at, just below and just above its value, and NULL.

Feature rows are generated from a grid of boundary values (made up for the
test) and scored by the Spark rules. Every flag, score, level, tier, wellness,
limit and advice column must agree with the rules as plain conditions.
"""

from __future__ import annotations

import math
import random

import pyarrow as pa

from decision_rules import decisions, risks
from helpers import assert_rows_match
from loanlens.operators.decisions import assess

EPS = 1e-9


def around(*points, extra=()):
    values = [None, *extra]
    for p in points:
        values += [p - EPS, p, p + EPS] if isinstance(p, float) else [p - 1, p, p + 1]
    return values


GRID = {
    "total_bureau_credits": around(0, 3, 5, extra=(1,)),
    "bureau_debt_ratio": around(0.5, 0.8, extra=(0.0, -0.2, 1.3)),
    "max_bureau_overdue_ever": around(0.0, extra=(50.0,)),
    "total_bureau_overdue": around(0.0, extra=(10.0,)),
    "bureau_prolongations": around(0),
    "prev_refused_count": around(2),
    "prev_approved_count": around(1),
    "prev_insurance_requests": around(1),
    "prev_approval_rate": around(0.5, extra=(0.0, 1.0)),
    "avg_cc_utilization": around(0.8, extra=(0.0, 1.5)),
    "cc_overdue_rate": around(0.1, extra=(0.0,)),
    "ext_source_avg": around(0.2, 0.3, 0.4, 0.6, 0.8, extra=(float("nan"), 1.2)),
    "income_burden_ratio": around(0.4, extra=(0.0,)),
    "credit_to_income_ratio": around(3.0, 6.0, 10.0, extra=(0.5,)),
    "age_years": around(25.0, 60.0, extra=(18.0,)),
    "annual_income": around(50000.0, 150000.0, 300000.0, extra=(0.0, -5.0)),
}
DOUBLES = {"bureau_debt_ratio", "max_bureau_overdue_ever", "total_bureau_overdue",
           "prev_approval_rate", "avg_cc_utilization", "cc_overdue_rate", "ext_source_avg",
           "income_burden_ratio", "credit_to_income_ratio", "age_years", "annual_income"}


def _rows(n: int = 600, seed: int = 11) -> dict[str, list]:
    rng = random.Random(seed)
    cols: dict[str, list] = {name: [] for name in GRID}
    cols["user_id"] = list(range(n))
    cols["target"] = [rng.choice([0, 1, None]) for _ in range(n)]
    cols["credit_amount"] = [rng.choice([None, 0.0, 100000.0]) for _ in range(n)]
    for name, values in GRID.items():
        for _ in range(n):
            v = rng.choice(values)
            if v is not None and name in DOUBLES:
                v = float(v)
            elif v is not None and name not in DOUBLES and isinstance(v, float):
                v = int(round(v))
            cols[name].append(v)
    return cols


def _arrow(cols) -> pa.Table:
    fields = {name: (pa.float64() if name in DOUBLES or name == "credit_amount" else pa.int64())
              for name in cols}
    return pa.table({name: pa.array(values, type=fields[name]) for name, values in cols.items()})


def test_rules_agree_with_plain_conditions_at_every_boundary(spark):
    cols = _rows()
    table = _arrow(cols)
    names = table.column_names
    schema = ", ".join(f"{n} {'double' if t == pa.float64() else 'bigint'}"
                       for n, t in zip(names, table.schema.types))
    features = spark.createDataFrame(list(zip(*[cols[n] for n in names])), schema)
    got = assess(features)
    scored = [{**row, **risks(row)} for row in (dict(zip(names, values)) for values in zip(*cols.values()))]
    expected = [{**row, **decisions(row)} for row in scored]
    judged = ["user_id", *risks(scored[0]), *decisions(scored[0])]
    rows = [tuple(r) for r in got.select(*judged).collect()]
    assert_rows_match(judged, rows, judged, [tuple(row[c] for c in judged) for row in expected], ignore=set(), close=1e-9)
    assert len(rows) == 600 and not any(
        isinstance(x, float) and math.isnan(x) for r in rows for x in r[1:19])
