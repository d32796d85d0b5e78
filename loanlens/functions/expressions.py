"""Column builders shared by all operators.

Every helper returns a :class:`pyspark.sql.Column` made of built-in
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` when the denominator is positive, else NULL.

    A negative or zero denominator gives NULL, and so does a NULL operand.
    The division sits inside the CASE branch, so ANSI mode never raises.
    """
    num, den = col(numerator), col(denominator)
    return F.when(den > 0, num / den)


def positive_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Like :func:`ratio`, but also NULL unless the numerator is positive."""
    num, den = col(numerator), col(denominator)
    return F.when((num > 0) & (den > 0), num / den)


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0; a NULL condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Ordered rule list: the value of the first true condition wins.

    With ``default=None`` and no match the result is NULL.
    """
    expr = None
    for cond, value in rules:
        value_col = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value_col) if expr is None else expr.when(cond, value_col)
    if expr is None:
        return F.lit(default)
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def run_stamp(run_ts: Column | None = None) -> Column:
    """Audit time stamp of a run: the given value or the query's start time."""
    return run_ts if run_ts is not None else F.current_timestamp()
