"""How much a whole loan portfolio can lose in ordinary and in very bad years.

Loans default together because a common factor, the state of the economy, moves
all default probabilities. For a given state they are independent, so the
distribution of the total is a product in the frequency domain. That product is
taken for many states, as Spark tasks, and averaged.

What the tasks get is bounded: at most ``1 / LARGE`` loans can each be more than
the share ``LARGE`` of the portfolio, and these count one by one, by their
rounded amounts. All smaller ones enter through the mean, variance and skewness
of their sum.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.sources.schemas import LOADED_AT

CONFIDENCES = (0.5, 0.9, 0.95, 0.99, 0.999)
CORRELATION = 0.15
UNITS = 2 ** 15  # the portfolio's amount in steps of the distribution
LARGE = 0.001
STATES = np.linspace(-6, 6, 241)  # of the economy, in standard deviations
NORMAL = NormalDist()


def probability_in(state: float, probability: float, correlation: float) -> float:
    """A loan's default probability in a given state of the economy."""
    if not 0 < probability < 1:
        return probability
    return NORMAL.cdf((NORMAL.inv_cdf(probability) - math.sqrt(correlation) * state) / math.sqrt(1 - correlation))


def _distribution(states: np.ndarray, weights: np.ndarray, groups: pd.DataFrame, correlation: float) -> np.ndarray:
    """Weighted sum of the total loss's distributions over states; the upper half of the result is below 0.

    ``groups`` has a row per probability and rounded amount in ``units`` (0 for
    small loans): the number of ``loans`` and the sums ``amount``, ``squares``,
    ``cubes`` and ``rounded`` (what rounding took away), all in units.
    """
    turn = 2j * np.pi / (2 * UNITS)
    frequency = np.arange(UNITS + 1)
    angle = frequency * (np.pi / UNITS)
    product = np.ones((len(states), UNITS + 1), complex)
    mean, variance, skew, moved, spread = (np.zeros(len(states)) for _ in range(5))
    step = STATES[1] - STATES[0]
    for probability, own in groups.groupby("probability"):
        chance = np.array([probability_in(state, probability, correlation) for state in states])
        later = np.array([probability_in(state + step, probability, correlation) for state in states])
        small, large = own[own["units"] == 0], own[own["units"] > 0]
        mean += chance * (small["amount"].sum() + large["rounded"].sum())
        variance += chance * (1 - chance) * small["squares"].sum()
        skew += chance * (1 - chance) * (1 - 2 * chance) * small["cubes"].sum()
        moved += (chance - later) * own["amount"].sum()
        spread += chance * (1 - chance) * own["squares"].sum()
        for units, loans in zip(large["units"], large["loans"]):
            wave = np.exp(turn * (frequency * int(units) % (2 * UNITS))) - 1
            for row, likely in enumerate(chance):
                factor = 1 + likely * wave
                product[row] *= factor if loans == 1 else factor ** int(loans)
    # Where neighbouring states lie further apart than their distributions are wide, these are widened to meet.
    variance += np.maximum(moved ** 2 - spread, 0) * (correlation > 0)
    whole = variance < 1  # narrower than a step: only whole steps can be told apart
    mean[whole], variance[whole], skew[whole] = np.round(mean[whole]), 0, 0
    for row, weight in enumerate(weights):
        product[row] *= weight * np.exp(1j * (angle * mean[row] - angle ** 3 * skew[row] / 6) - angle ** 2 * variance[row] / 2)
    return np.fft.irfft(product.sum(axis=0).conj(), 2 * UNITS)


def loss_distribution(spark: SparkSession, loans: DataFrame, correlation: float = CORRELATION) -> DataFrame:
    """Mean total loss, and the loss that the total stays within at each of ``CONFIDENCES``.

    ``loans`` has an ``amount`` above 0, lost as a whole, and a default
    ``probability``, of which there should be few different ones. With
    ``correlation`` 0 (it must be below 1) loans default independently. Without
    loans all results are 0.
    """
    known = loans.agg(F.sum("amount").alias("total"), F.sum(F.col("amount") * F.col("probability")).alias("mean")).first()
    total, columns = known["total"] or 0.0, "confidence double, expected_loss double, loss_at_confidence double"
    if not total:
        return spark.createDataFrame([(level, 0.0, 0.0) for level in CONFIDENCES], columns)
    amount = F.col("amount") / F.lit(total / UNITS)
    units = F.when(amount >= LARGE * UNITS, F.round(amount)).otherwise(0).cast("int")
    groups = (loans.select("probability", amount.alias("amount"), units.alias("units")).groupBy("probability", "units").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("amount").alias("amount"), F.sum(F.expr("amount * amount")).alias("squares"),
        F.sum(F.expr("amount * amount * amount")).alias("cubes"), F.sum(F.expr("amount - units")).alias("rounded"))).toPandas()
    states = STATES if correlation else np.zeros(1)
    weights = np.exp(-states ** 2 / 2)
    weights /= weights.sum()

    def distributions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["id"].to_numpy()
            if len(own):
                found = _distribution(states[own], weights[own], groups, correlation)
                yield pd.DataFrame({"loss": np.arange(len(found)), "likely": found})

    tasks = min(len(states), 32)
    steps = (spark.range(0, len(states), 1, tasks).mapInPandas(distributions, "loss int, likely double")
             .groupBy("loss").agg(F.sum("likely").alias("likely")).toPandas().sort_values("loss"))
    below = np.cumsum(np.roll(steps["likely"].to_numpy(), UNITS // 2))
    counts = groups.groupby("probability")["loans"].sum()
    nothing = sum(weight * math.prod((1 - probability_in(state, probability, correlation)) ** int(number)
                                     for probability, number in counts.items()) for state, weight in zip(states, weights))

    def within(level: float) -> float:
        if nothing >= level:
            return 0.0
        return min(max(int(np.searchsorted(below, level - 1e-9)) - UNITS // 2, 0), UNITS) * total / UNITS

    return spark.createDataFrame([(level, known["mean"], within(level)) for level in CONFIDENCES], columns)


def with_copies(applications: DataFrame) -> DataFrame:
    """Each different landed application once, with its number of ``copies`` and whether it is its id's ``newest`` load."""
    different = applications.groupBy(*applications.columns).agg(F.count(F.lit(1)).alias("copies"))
    newest = (applications.where("SK_ID_CURR IS NOT NULL").groupBy(F.col("SK_ID_CURR").alias("id"))
              .agg(F.max(LOADED_AT).alias("last_load")))
    joined = different.join(newest, F.col("SK_ID_CURR") == F.col("id"), "left")
    return joined.withColumn("newest", F.coalesce(F.col(LOADED_AT) == F.col("last_load"), F.lit(False))).drop("id", "last_load")


def loans_at_risk(scored: DataFrame) -> DataFrame:
    """Current loans with the default rate of their risk level, which counts every landed copy.

    ``scored`` has ``risk_level``, ``target``, ``credit_amount`` and the columns
    of ``with_copies``. Loans of a level without a known outcome are left out.
    """
    rates = scored.where("target IN (0, 1)").groupBy("risk_level").agg(
        (F.sum(F.col("target") * F.col("copies")) / F.sum("copies")).alias("probability"))
    finite = "newest AND credit_amount > 0 AND credit_amount < double('infinity')"
    return scored.where(finite).join(rates, "risk_level").select(F.col("credit_amount").alias("amount"), "probability")
