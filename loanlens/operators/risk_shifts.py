"""Dates from which applications became riskier or safer for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHIFTS = "income_type string, first_date date, last_date date, applications bigint, avg_risk_score double"


def best_periods(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, factor: float) -> list[int]:
    """Where periods start in a series of days, each given by the count, sum and sum of squares of its scores.

    The periods have the smallest total of squared distances from each period's
    average plus a penalty per period after the first. A start is no longer tried
    once it can't be part of the best result for any later day.
    """
    many, total, square = (np.append(0.0, np.cumsum(column, dtype=np.float64)) for column in (counts, sums, squares))
    spread = max(square[-1] - total[-1] ** 2 / many[-1], 0.0)
    penalty = factor * np.log(len(counts)) * spread / many[-1]
    equal = 1e-9 * (1 + spread)  # costs this close count as equal, and fewer periods win
    cost, periods, start = np.zeros(len(many)), np.zeros(len(many), np.int64), np.zeros(len(many), np.int64)
    cost[0] = -penalty
    tried = np.array([0])
    for end in range(1, len(many)):
        inside = total[end] - total[tried]
        costs = cost[tried] + square[end] - square[tried] - inside ** 2 / (many[end] - many[tried])
        near = np.flatnonzero(costs <= costs.min() + equal)
        best = near[np.argmin(periods[tried[near]])]
        cost[end], start[end] = costs[best] + penalty, tried[best]
        periods[end] = periods[tried[best]] + 1
        tried = np.append(tried[costs <= cost[end] + equal], end)
    starts, end = [], len(counts)
    while end:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def risk_shift_dates(scored: DataFrame, factor: float = 3.0) -> DataFrame:
    """Periods of steady risk per income type, from rows with ``income_type``, ``date`` and ``total_risk_score``.

    Scores are first summed per type and day, so a task holds one row per day
    of a type, however many applications there are. A higher ``factor`` gives
    fewer periods. Rows without a date are left out.
    """
    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        starts = best_periods(*(days[name].to_numpy() for name in ("applications", "total", "squares")), factor)
        sums = np.add.reduceat(days[["applications", "total"]].to_numpy(), starts, axis=0)
        lasts = [*(start - 1 for start in starts[1:]), len(days) - 1]
        return pd.DataFrame({
            "income_type": days["income_type"].iloc[0], "first_date": days["date"].iloc[starts].to_numpy(),
            "last_date": days["date"].iloc[lasts].to_numpy(), "applications": sums[:, 0],
            "avg_risk_score": sums[:, 1] / sums[:, 0]})

    score = F.col("total_risk_score").cast("bigint")
    by_day = scored.where("date IS NOT NULL").groupBy("income_type", "date").agg(
        F.count(F.lit(1)).alias("applications"), F.sum(score).alias("total"), F.sum(score * score).alias("squares"))
    return by_day.groupBy("income_type").applyInPandas(cut, SHIFTS)
