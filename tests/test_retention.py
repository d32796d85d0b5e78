"""Purged tables against a plain row-by-row purge."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from loanlens import jobs
from loanlens.plans.storage import TableStore

TABLES = ("application_train", "application_dates", "bureau", "previous_application", "credit_card_balance")


def _stored(spark, root, table):
    return spark.read.parquet(TableStore(spark, root).published_versions(table, after=None).popitem()[1])


@pytest.mark.parametrize("as_of", [None, "2028-02-29"])
def test_purge_equals_plain_purge(spark, odd, as_of):
    tables = {name: pq.read_table(os.path.join(odd, f"{name}.parquet")).to_pylist() for name in TABLES}
    newest = dt.date.fromisoformat(as_of) if as_of else max(row["_loaded_at"] for row in tables["application_dates"]).date()
    limit = newest.replace(year=newest.year - 4)
    latest = {}
    for row in tables["application_dates"]:
        if row["SK_ID_CURR"] is not None and row["APPLICATION_DATE"]:
            latest[row["SK_ID_CURR"]] = max(latest.get(row["SK_ID_CURR"], (row["_loaded_at"], dt.date.min)),
                                            (row["_loaded_at"], row["APPLICATION_DATE"]))
    expired = {number for number, (_, date) in latest.items() if date < limit}
    earlier = {gone: {row["SK_ID_PREV"] for row in tables["previous_application"] if (row["SK_ID_CURR"] in expired) == gone}
               for gone in (True, False)}
    orphaned = earlier[True] - earlier[False] - {None}
    root = tempfile.mkdtemp(prefix="purged-")
    report = {row["table_name"]: tuple(row)[1:] for row in jobs.purge_expired_applicants(spark, odd, as_of, root=root).collect()}
    assert set(report) == set(TABLES)
    for name, rows in tables.items():
        gone = [row["SK_ID_CURR"] in expired or (name == "credit_card_balance" and row["SK_ID_CURR"] is None
                                                 and row["SK_ID_PREV"] in orphaned) for row in rows]
        ids = {row["SK_ID_CURR"] for row, removed in zip(rows, gone) if removed} - {None}
        assert report[name] == (len(ids), sum(gone), len(rows) - sum(gone))
        kept = Counter(row["SK_ID_CURR"] for row, removed in zip(rows, gone) if not removed)
        assert Counter(row[0] for row in _stored(spark, root, name).select("SK_ID_CURR").collect()) == kept
    marts = _stored(spark, root, "fct_loan_risk_assessment").select("user_id").distinct().collect()
    assert not expired & {row[0] for row in marts}
