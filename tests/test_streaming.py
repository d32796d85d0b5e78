"""Continuous jobs equal their batch counterparts after files arrive in pieces.

Each landing table is cut into several Parquet files. Part of them is
streamed, the job is stopped, the rest arrives in reverse order (so older
rows land later) and the job is started again from its checkpoint.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import AUDIT_COLUMNS, assert_rows_match
from loanlens import jobs
from loanlens.plans.storage import TableStore
from loanlens.sources.schemas import LANDING_TABLES
from loanlens.streaming import continuous as streams

PIECES = 4
AS_OF = "2027-01-08 00:00:00"


def _split(src: str, dst: str, table: str, pieces: list[int]) -> None:
    """Write chosen pieces of a landing table as separate files of a folder."""
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    folder = os.path.join(dst, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-data.num_rows // PIECES)
    for i in pieces:
        pq.write_table(data.slice(i * size, size), os.path.join(folder, f"piece-{i}.parquet"))


def _arrive(src: str, dst: str, pieces: list[int]) -> None:
    for table in LANDING_TABLES:
        _split(src, dst, table, pieces)


def _rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


@pytest.fixture()
def arriving(odd):
    dst = tempfile.mkdtemp(prefix="arriving-")
    _arrive(odd, dst, [0, 2])
    return odd, dst


def test_arriving_applications_scored_once_against_history(spark, odd):
    dst = tempfile.mkdtemp(prefix="arriving-")
    for table in ("bureau", "previous_application", "credit_card_balance"):
        _split(odd, dst, table, list(range(PIECES)))
    _split(odd, dst, "application_train", [1, 3])
    root = tempfile.mkdtemp(prefix="stream-root-")
    streams.stream_new_application_risk(spark, dst, root).collect()
    _split(odd, dst, "application_train", [2, 0])
    got = streams.stream_new_application_risk(spark, dst, root)
    expected = jobs.assessed(spark, odd).select(
        F.col("user_id"), F.col("target").alias("loan_defaulted"), "total_risk_score",
        "risk_level", "primary_recommendation")
    assert_rows_match(*_rows(got), *_rows(expected), close=0)


@pytest.mark.parametrize("job,batch", [
    ("stream_card_rollup", "card_rollup"),
    ("stream_bureau_rollup", "bureau_rollup"),
    ("stream_previous_application_rollup", "previous_application_rollup"),
    ("stream_quality_alerts", "run_quality_tests"),
    ("stream_freshness_monitor", "source_freshness"),
])
def test_stream_equals_batch_after_restart(spark, arriving, job, batch):
    full, dst = arriving
    root = tempfile.mkdtemp(prefix="stream-root-")
    run = getattr(streams, job)
    timed = job == "stream_freshness_monitor"
    args = (spark, dst, root) + ((F.lit(AS_OF).cast("timestamp"),) if timed else ())
    run(*args).collect()
    _arrive(full, dst, [3, 1])          # the rest, newest piece first
    result = run(*args)
    names, rows = _rows(getattr(jobs, batch)(spark, full, **({"as_of": AS_OF} if timed else {})))
    got_names, got = _rows(result)
    assert_rows_match(got_names, got, names, rows, ignore=AUDIT_COLUMNS, close=1e-9)


def test_compacted_stream_reads_the_same(spark, odd):
    """Small micro-batches with a snapshot after every one give the batch result."""
    dst = tempfile.mkdtemp(prefix="arriving-")
    _split(odd, dst, "credit_card_balance", list(range(PIECES)))
    root = tempfile.mkdtemp(prefix="stream-root-")
    from loanlens.streaming import runner
    original = runner.stream_landing

    def one_file_at_a_time(spark_, location, table, max_files_per_trigger=None):
        return original(spark_, location, table, max_files_per_trigger=1)

    streams.stream_landing = one_file_at_a_time
    try:
        got = streams.stream_card_rollup(spark, dst, root, compact_every=2)
    finally:
        streams.stream_landing = original
    assert_rows_match(*_rows(got), *_rows(jobs.card_rollup(spark, odd)), ignore=AUDIT_COLUMNS,
                      close=1e-9)


def test_stream_restart_without_new_files_changes_nothing(spark, arriving):
    _, dst = arriving
    root = tempfile.mkdtemp(prefix="stream-root-")
    first = _rows(streams.stream_card_rollup(spark, dst, root))
    again = _rows(streams.stream_card_rollup(spark, dst, root))
    assert_rows_match(*first, *again, ignore=AUDIT_COLUMNS, close=0)


STREAMS = {
    "stream_card_rollup": "card_rollup", "stream_bureau_rollup": "bureau_rollup",
    "stream_previous_application_rollup": "previous_application_rollup",
    "stream_quality_alerts": "run_quality_tests", "stream_freshness_monitor": "source_freshness",
    "stream_new_application_risk": "assessed",
}


@pytest.mark.parametrize("job", sorted(STREAMS))
def test_files_with_an_old_time_stamp_are_read(spark, odd, job):
    """A file that arrives late with a month-old modification time counts like any other."""
    dst, root = tempfile.mkdtemp(prefix="arriving-"), tempfile.mkdtemp(prefix="stream-root-")
    late = ["application_train"] if job == "stream_new_application_risk" else list(LANDING_TABLES)
    for table in LANDING_TABLES:
        _split(odd, dst, table, [0, 2] if table in late else list(range(PIECES)))
    options = {"as_of": AS_OF} if job == "stream_freshness_monitor" else {}
    getattr(jobs, job)(spark, dst, root=root, **options).collect()
    for table in late:
        _split(odd, dst, table, [3, 1])
        for piece in (1, 3):
            file = os.path.join(dst, f"{table}.parquet", f"piece-{piece}.parquet")
            month_ago = os.path.getmtime(file) - 30 * 86_400
            os.utime(file, (month_ago, month_ago))
    names, rows = _rows(getattr(jobs, job)(spark, dst, root=root, **options))
    expected = getattr(jobs, STREAMS[job])(spark, odd, **options)
    if job == "stream_new_application_risk":
        expected = expected.withColumnRenamed("target", "loan_defaulted")
    assert_rows_match(names, rows, *_rows(expected), ignore=AUDIT_COLUMNS, close=1e-9)


def test_streams_read_tables_that_ingest_landed(spark, odd):
    landed = tempfile.mkdtemp(prefix="landed-")
    jobs.ingest_landing_tables(spark, odd, root=landed).collect()
    got = jobs.stream_bureau_rollup(spark, landed)
    assert_rows_match(*_rows(got), *_rows(jobs.bureau_rollup(spark, odd)), ignore=AUDIT_COLUMNS, close=1e-9)


def test_sums_and_distinct_counts_change_together(spark, odd, monkeypatch):
    """Every micro-batch updates both for the same applicants, so a file that lands in between can't part them."""
    dst, root = tempfile.mkdtemp(prefix="arriving-"), tempfile.mkdtemp(prefix="stream-root-")
    _split(odd, dst, "bureau", [0, 1])
    original = streams.stream_landing
    monkeypatch.setattr(streams, "stream_landing", lambda *args: original(*args, max_files_per_trigger=1))
    streams.stream_bureau_rollup(spark, dst, root)
    batches = TableStore(spark, root).published_versions("bureau_groups", after=None)
    assert len(batches) >= 2
    for path in batches.values():
        groups = spark.read.parquet(path).select("user_id", F.col("distinct_measure").isNull().alias("sums")).distinct()
        assert groups.groupBy("user_id").count().where("count <> 2").count() == 0
