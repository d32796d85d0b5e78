"""The yearly interest rate that a loan really costs, from its credit, instalment and term."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_INTEREST = 1e-9  # yearly rates this close to 0 are given as 0
MOST_STEPS = 200


def monthly_rates(credit: np.ndarray, instalment: np.ndarray, payments: np.ndarray) -> np.ndarray:
    """Rates at which the instalments, the first due after a month, are worth the credit today.

    All values must be finite and above 0. Newton's method looks for
    i = ln(1 + rate). The logarithm of the instalments' worth falls and is convex
    in i, so the steps lead to its only root from any start.
    """
    wanted, found = np.log(credit) - np.log(instalment), np.zeros(len(credit))
    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        for _ in range(MOST_STEPS):
            size = np.abs(found)
            flat = size * payments < 1e-12  # here all instalments are worth the same
            worth = np.where(flat, np.log(payments), np.log(np.expm1(-size * payments) / np.expm1(-size)))
            slope = np.where(flat, (1 - payments) / 2, payments / np.expm1(size * payments) - 1 / np.expm1(size))
            worth += np.where(found > 0, -size, size * payments)
            slope = np.where(found > 0, slope - 1, -slope - payments)
            step = (worth - wanted) / slope
            found -= step
            if (np.abs(step) <= 1e-15 * (1 + np.abs(found))).all():
                break
    return np.expm1(found)


def implied_interest_rates(previous: DataFrame) -> DataFrame:
    """Every earlier application with the yearly rate that its credit, instalment and term imply.

    The rate is twelve times the monthly one, below 0 if the instalments add up
    to less than the credit, and NULL if a value is missing, not finite or not above 0.
    """
    @F.pandas_udf("double")
    def yearly(credit: pd.Series, instalment: pd.Series, payments: pd.Series) -> pd.Series:
        values = [column.to_numpy(np.float64, na_value=np.nan) for column in (credit, instalment, payments)]
        usable = np.all([np.isfinite(column) & (column > 0) for column in values], axis=0)
        rates = 12 * monthly_rates(*(column[usable] for column in values))
        result = pd.Series(np.nan, credit.index)  # becomes NULL
        result[usable] = np.where(np.abs(rates) <= NO_INTEREST, 0.0, rates)
        return result

    return previous.select("SK_ID_PREV", "SK_ID_CURR",
                           yearly("AMT_CREDIT", "AMT_ANNUITY", "CNT_PAYMENT").alias("implied_yearly_rate"))
