"""The command-line runner lists jobs and stores a job's result."""

from __future__ import annotations

import os
import tempfile

import pytest

from loanlens.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"decision_guide", "run_quality_tests", "stream_card_rollup"} <= listed
    assert listed == set(available_jobs())


def test_runs_a_job_into_a_new_folder(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "auc")
    assert main(["risk_score_auc", "--landing", sf0001, "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0]["positives"] + rows[0]["negatives"] > 0
    with pytest.raises(Exception):
        main(["risk_score_auc", "--landing", sf0001, "--out", out])  # never replaces a path
