"""Portfolio losses, implied interest rates and risk shifts against plain computations."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from statistics import NormalDist

import numpy as np
import pytest

from loanlens import jobs
from loanlens.operators.interest_rates import implied_interest_rates
from loanlens.operators.portfolio_loss import loss_distribution, probability_in
from loanlens.operators.risk_shifts import best_periods, risk_shift_dates

NORMAL = NormalDist()


def _quantiles(spark, loans, correlation):
    rows = loss_distribution(spark, spark.createDataFrame(loans, "amount double, probability double"), correlation).collect()
    return rows[0]["expected_loss"], {row["confidence"]: row["loss_at_confidence"] for row in rows}


@pytest.mark.parametrize("correlation", [0.0, 0.15])
def test_losses_of_few_loans_equal_enumeration(spark, correlation):
    """All ways in which eleven made-up loans can default."""
    loans = [(1000.0 + 137 * number ** 2, 0.3 if number % 3 else 0.05) for number in range(11)]
    states = np.linspace(-7, 7, 701) if correlation else np.zeros(1)
    weights = np.exp(-states ** 2 / 2)
    weights /= weights.sum()
    chances = np.array([[probability_in(state, p, correlation) for _, p in loans] for state in states])
    outcomes = []
    for defaults in itertools.product((False, True), repeat=len(loans)):
        likely = np.where(defaults, chances, 1 - chances).prod(axis=1) @ weights
        outcomes.append((sum(amount for (amount, _), lost in zip(loans, defaults) if lost), likely))
    outcomes.sort()
    below = np.cumsum([likely for _, likely in outcomes])
    mean, found = _quantiles(spark, loans, correlation)
    assert mean == pytest.approx(sum(amount * p for amount, p in loans))
    for level, loss in found.items():
        near = [outcomes[np.searchsorted(below, level + off * (1 - level))][0] for off in (-0.05, 0, 0.05)]
        assert near[0] * 0.99 <= loss <= near[-1] * 1.01


def test_losses_of_many_loans_near_their_limit(spark):
    """With very many equal loans only the economy matters, or, if independent, the normal distribution."""
    many, p = 40_000, 0.08
    _, together = _quantiles(spark, [(10.0, p)] * many, 0.15)
    _, alone = _quantiles(spark, [(10.0, p)] * many, 0.0)
    for level in together:
        limit = 10 * many * probability_in(-NORMAL.inv_cdf(level), p, 0.15)
        assert together[level] == pytest.approx(limit, rel=0.01)
        assert alone[level] == pytest.approx(10 * (many * p + NORMAL.inv_cdf(level) * math.sqrt(many * p * (1 - p))), rel=0.01)


def test_no_loans_lose_nothing(spark):
    assert _quantiles(spark, [], 0.15) == (0, dict.fromkeys((0.5, 0.9, 0.95, 0.99, 0.999), 0))


def test_portfolio_losses_grow_with_confidence(spark, odd):
    losses = [row["loss_at_confidence"] for row in jobs.portfolio_loss_distribution(spark, odd).orderBy("confidence").collect()]
    assert len(losses) == 5 and losses == sorted(losses) and losses[-1] > 0


def test_instalments_at_the_implied_rate_are_worth_the_credit(spark):
    loans = [(credit, instalment, payments) for credit in (1.0, 900.0, 1e6) for instalment in (0.5, 100.0, 3e5)
             for payments in (1, 2, 12, 60)]
    odd_ones = [(None, 1.0, 1), (1.0, None, 1), (1.0, 1.0, None), (0.0, 1.0, 1), (1.0, -1.0, 1), (1.0, 1.0, 0),
                (math.nan, 1.0, 1), (1.0, math.inf, 1)]
    rows = spark.createDataFrame([(number, None, *loan) for number, loan in enumerate(loans + odd_ones + [(1200.0, 100.0, 12)])],
                                 "SK_ID_PREV bigint, SK_ID_CURR bigint, AMT_CREDIT double, AMT_ANNUITY double, CNT_PAYMENT bigint")
    found = [row["implied_yearly_rate"] for row in implied_interest_rates(rows).orderBy("SK_ID_PREV").collect()]
    assert found[len(loans):] == [None] * len(odd_ones) + [0]
    for (credit, instalment, payments), rate in zip(loans, found):
        growth = 1 + rate / 12
        if growth > 1e-3:  # closer to 0, the rate's own rounding outweighs its effect
            assert sum(instalment * (1 / growth) ** month for month in range(1, payments + 1)) == pytest.approx(credit, rel=1e-6)


def _cost(scores, cuts, penalty):
    parts = np.split(np.arange(len(scores)), cuts)
    joined = [np.concatenate([scores[day] for day in part]) for part in parts]
    return sum(((part - part.mean()) ** 2).sum() for part in joined) + penalty * len(cuts)


def test_periods_cost_least_of_all_ways_to_cut():
    random = np.random.default_rng(5)
    for _ in range(30):
        days = int(random.integers(1, 9))
        level = random.integers(0, 6, days) * (random.random(days) < 0.4)
        scores = [random.integers(0, 4, random.integers(1, 4)) + level[:day + 1].sum() for day in range(days)]
        penalty = 1.5 * math.log(days) * np.concatenate(scores).var()
        starts = best_periods(*(np.array([measure(day) for day in scores]) for measure in (len, np.sum, lambda day: (day ** 2).sum())), 1.5)
        least = min(_cost(scores, list(cuts), penalty) for many in range(days) for cuts in itertools.combinations(range(1, days), many))
        assert starts[0] == 0 and _cost(scores, starts[1:], penalty) == pytest.approx(least)


def test_a_lasting_shift_is_dated(spark):
    """Two made-up types: one becomes riskier on its 60th day, one (NULL) never does."""
    first = dt.date(2024, 1, 1)
    rows = [(kind, first + dt.timedelta(day), (day * 7 + turn) % 3 + (4 if kind and day >= 60 else 0))
            for kind in ("Working", None) for day in range(100) for turn in range(5)] + [("Working", None, 12)]
    found = risk_shift_dates(spark.createDataFrame(rows, "income_type string, date date, total_risk_score int")).collect()
    assert sorted((row["income_type"] or "", row["first_date"], row["last_date"], row["applications"]) for row in found) == [
        ("", first, first + dt.timedelta(99), 500), ("Working", first, first + dt.timedelta(59), 300),
        ("Working", first + dt.timedelta(60), first + dt.timedelta(99), 200)]


def test_shifts_cover_all_dated_applications(spark, sf001):
    few, many = (jobs.risk_shift_dates(spark, sf001, factor).collect() for factor in (3.0, 0.5))
    assert sum(row["applications"] for row in few) == sum(row["applications"] for row in many) > 0
    assert len(few) <= len(many)
