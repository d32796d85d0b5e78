"""Comparison helpers: reference SQL results on DuckDB versus Spark results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

AUDIT_COLUMNS = {
    "stg_processed_at", "int_app_calculated_at", "int_bureau_calculated_at",
    "int_credit_card_calculated_at", "int_bureau_aggregated_at",
    "int_previous_applications_aggregated_at", "int_credit_card_aggregated_at", "fct_created_at",
}
LANDING = ("application_train", "bureau", "previous_application", "credit_card_balance")


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING:
        path = os.path.join(location, t) + ".parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(location: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = duck(location).execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__,
                  round(x, 4) if isinstance(x, float) else x if x is not None else 0)
                 for x in row)


def assert_rows_match(names_a, rows_a, names_b, rows_b, ignore=AUDIT_COLUMNS, close=1e-6):
    cols = [c for c in names_a if c not in ignore]
    missing = [c for c in cols if c not in names_b]
    assert not missing, f"reference lacks columns {missing}"
    ia = [names_a.index(c) for c in cols]
    ib = [names_b.index(c) for c in cols]
    a = sorted((tuple(_norm(r[i]) for i in ia) for r in rows_a), key=_key)
    b = sorted((tuple(_norm(r[i]) for i in ib) for r in rows_b), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs reference {len(b)}"
    for ra, rb in zip(a, b):
        for name, x, y in zip(cols, ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=close, abs_tol=close), (name, ra, rb)
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert math.isclose(float(x), float(y), rel_tol=close, abs_tol=close), (name, ra, rb)
            else:
                assert x == y, (name, ra, rb)


def assert_same(spark_df, location: str, sql: str, ignore=AUDIT_COLUMNS, close=1e-6):
    """The Spark result equals the reference SQL result as a multiset of rows."""
    rows = [tuple(r) for r in spark_df.collect()]
    names_b, rows_b = duck_rows(location, sql)
    assert_rows_match(spark_df.columns, rows, names_b, rows_b, ignore, close)
