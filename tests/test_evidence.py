"""Features as known at landing, similar applicants and weight of evidence against plain computations."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import assert_rows_match
from loanlens import jobs
from loanlens.operators import similar_applicants as similar
from loanlens.operators.evidence import feature_weight_of_evidence
from loanlens.operators.point_in_time import OUTPUT
from loanlens.operators.risk import with_risk
from loanlens.operators.reports import utc_date
from loanlens.plans.layers import processing_relations
from loanlens.sources.landing import scan_all


def test_features_know_only_what_was_landed(spark, odd):
    """For the busiest landing days: the usual features over tables that end with that day."""
    known = jobs.features_as_known_at_landing(spark, odd).withColumn("day", utc_date(F.col("loaded_at")))
    tables = scan_all(spark, odd)
    assert known.count() == tables["application_train"].count()
    busiest = [row["day"] for row in known.groupBy("day").count().orderBy(F.desc("count"), "day").limit(2).collect()]
    for day in [*busiest, known.agg(F.max("day")).first()[0]]:
        until = {name: rows.where(utc_date(F.col("_loaded_at")) <= F.lit(day)) for name, rows in tables.items()}
        features = processing_relations(until, keep=("_loaded_at",)).features(carry=("_loaded_at",))
        expected = with_risk(features).where(utc_date(F.col("_loaded_at")) == F.lit(day)).select("user_id", "target", *OUTPUT)
        found = known.where(F.col("day") == F.lit(day)).select("user_id", "target", *OUTPUT)
        assert_rows_match(found.columns, [tuple(row) for row in found.collect()],
                          found.columns, [tuple(row) for row in expected.collect()])


def _brute_force(rows: list[tuple]) -> list[tuple]:
    """User, number of neighbours and distance of the farthest, measuring every pair."""
    usable = [row for row in rows if row[0] is not None and all(v is not None and math.isfinite(v) for v in row[2:])]
    places = np.array([row[2:] for row in usable])
    places = places / np.where(places.std(axis=0) > 0, places.std(axis=0), np.inf)
    users, known = np.array([row[0] for row in usable]), np.array([row[1] in (0, 1) for row in usable])
    expected = []
    for user, place in zip(users, places):
        distances = np.sort(np.sqrt(((places - place) ** 2).sum(axis=1))[known & (users != user)])[:100]
        expected.append((int(user), len(distances), float(distances[-1]) if len(distances) else None))
    return expected


@pytest.mark.parametrize("many, cell", [(3000, 150), (60, 2048)])
def test_similar_applicants(spark, monkeypatch, many, cell):
    """Made-up applicants: dense and sparse regions, equal points, repeated and unusable rows."""
    monkeypatch.setattr(similar, "CELL_POINTS", cell)
    random = np.random.default_rng(many)
    places = np.concatenate([random.normal(0, 1, (many // 2, 4)), random.exponential(5, (many // 4, 4)),
                             np.full((many // 4, 4), 2.0)])
    rows = [(int(random.integers(0, many)), [0, 0, 1, 2, None][at % 5], *place) for at, place in enumerate(places.tolist())]
    rows += rows[:20] + [(None, 0, 1.0, 1.0, 1.0, 1.0), (1, 0, None, 1.0, 1.0, 1.0), (2, 1, float("nan"), 1.0, 1.0, 1.0)]
    frame = spark.createDataFrame(rows, ", ".join(["user_id bigint", "target bigint", *(f"{f} double" for f in similar.FEATURES)]))
    found = similar.similar_applicant_default_rate(frame).collect()
    columns = ["user_id", "neighbours", "farthest"]
    assert_rows_match(columns, [tuple(row)[:3] for row in found], columns, _brute_force(rows))
    assert all(0 <= row["neighbour_default_rate"] <= 1 for row in found)
    assert similar.similar_applicant_default_rate(frame.limit(0)).collect() == []
    alone = similar.similar_applicant_default_rate(frame.limit(1)).first()
    assert tuple(alone)[1:] == (0, None, None)


def test_weight_of_evidence(spark, odd):
    features = jobs.application_features(spark, odd)
    rows = [row.asDict() for row in features.where("target IN (0, 1)").collect()]
    expected, labels = [], ("string", "boolean")
    for name, kind in features.dtypes:
        if name in ("user_id", "target", "fct_created_at"):
            continue
        values = [row[name] for row in rows]
        order = sorted((v for v in values if v is not None), key=lambda v: (v != v, v)) if kind not in labels else []
        first = {}
        for at, value in enumerate(order):
            first.setdefault(str(value), at)
        bins = defaultdict(lambda: [0, 0])
        for row, value in zip(rows, values):
            own = value if value is None or kind == "string" else str(value).lower() if kind == "boolean" else str(10 * first[str(value)] // len(order))
            bins[own][row["target"]] += 1
        good, bad = (sum(b[side] for b in bins.values()) + len(bins) / 2 for side in (0, 1))
        shares = {own: ((b[0] + 0.5) / good, (b[1] + 0.5) / bad) for own, b in bins.items()}
        value = sum((g - b) * math.log(g / b) for g, b in shares.values())
        expected += [(name, own, sum(b), b[1], math.log(shares[own][0] / shares[own][1]), value) for own, b in bins.items()]
    found = feature_weight_of_evidence(features)
    assert_rows_match(found.columns, [tuple(row) for row in found.collect()], found.columns, expected)
