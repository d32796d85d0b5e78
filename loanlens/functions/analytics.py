"""Reusable analytics: weighted average, calendar differences, shares, ranks.

Two forms are offered where the plain form has a scale trap:

* Column helpers (``weighted_avg``, ``date_diff``, ``percent_of_total``,
  ``rank_within_group``) drop into any ``select`` or ``agg``.
* DataFrame helpers (``with_share_of_group_total``, ``with_rank_within_group``)
  compute the same values without funnelling one huge group through one
  task: shares aggregate first and join the totals back, ranks count rows
  per value and spread the counts by range over separate tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.expressions import col
from loanlens.session import run_dir

DATE_PARTS = ("year", "quarter", "month", "week", "day", "hour", "minute", "second")


def weighted_avg(value: str | Column, weight: str | Column) -> Column:
    """Aggregate ``sum(value * weight) / sum(weight)``.

    A product with a NULL factor is skipped in the numerator, but a row with a
    NULL value and a non-NULL weight still adds its weight to the denominator.
    NULL when the weights sum to 0 or to NULL.
    """
    v, w = col(value), col(weight)
    return F.try_divide(F.sum(v * w), F.sum(w))


def date_diff(start: str | Column, end: str | Column, date_part: str = "day") -> Column:
    """Calendar boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the unit first, so 2023-12-31 23:59:59 to
    2024-01-01 00:00:00 is 1 in every unit. Weeks start on Monday. The result
    is negative when ``end`` is earlier. Evaluated in the session time zone.
    """
    part = date_part.lower()
    if part not in DATE_PARTS:
        raise ValueError(f"unsupported date part {date_part!r}; use one of {DATE_PARTS}")
    s, e = col(start), col(end)
    if part == "day":
        return F.datediff(F.to_date(e), F.to_date(s)).cast("bigint")
    if part == "week":
        return (F.datediff(F.to_date(F.date_trunc("week", e)),
                           F.to_date(F.date_trunc("week", s))) / 7).cast("bigint")
    if part in ("year", "quarter", "month"):
        per_year = {"year": 1, "quarter": 4, "month": 12}[part]
        sub = {"year": None, "quarter": F.quarter, "month": F.month}[part]

        def ordinal(c: Column) -> Column:
            base = F.year(c).cast("bigint") * per_year
            return base if sub is None else base + sub(c) - 1

        return ordinal(e) - ordinal(s)
    return F.timestamp_diff(part.upper(), F.date_trunc(part, s), F.date_trunc(part, e))


def percent_of_total(value: str | Column, group_by: str | Column | list) -> Column:
    """A row's share of its group's total, as a fraction (window form).

    NULL when the row's value is NULL or the group total is 0 or NULL. Fine
    for bounded groups; use :func:`with_share_of_group_total` when one group
    may hold a large part of the data.
    """
    keys = group_by if isinstance(group_by, list) else [group_by]
    w = Window.partitionBy(*[col(k) for k in keys])
    v = col(value)
    return F.try_divide(v, F.sum(v).over(w))


def rank_within_group(value: str | Column, partition_by: str | Column | list,
                      order_by: str = "DESC") -> Column:
    """Rank with ties and gaps within a group (window form).

    NULL counts as the largest value: first under DESC, last under ASC.
    """
    keys = partition_by if isinstance(partition_by, list) else [partition_by]
    v = col(value)
    order = _order(v, order_by)
    return F.rank().over(Window.partitionBy(*[col(k) for k in keys]).orderBy(order))


def _order(v: Column, order_by: str) -> Column:
    direction = order_by.upper()
    if direction == "DESC":
        return v.desc_nulls_first()
    if direction == "ASC":
        return v.asc_nulls_last()
    raise ValueError("order_by must be 'ASC' or 'DESC'")


def with_share_of_group_total(df: DataFrame, value: str, group_by: str,
                              out: str) -> DataFrame:
    """Append ``out`` = value / group total, aggregating before joining back.

    The totals are a partial-then-final aggregate (map-side combine), so a hot
    group never lands whole in one task; the join back is an equi-join on a
    NULL-safe key, which adaptive execution splits when one key is skewed.
    """
    totals = (df.groupBy(F.col(group_by).alias("__g"))
                .agg(F.sum(value).alias("__total")))
    joined = df.join(totals, df[group_by].eqNullSafe(totals["__g"]), "left")
    return (joined.withColumn(out, F.try_divide(F.col(value), F.col("__total")))
                  .drop("__g", "__total"))


def with_rank_within_group(df: DataFrame, value: str, group_by: str, out: str,
                           order_by: str = "DESC") -> DataFrame:
    """Append ``out`` = rank of numeric ``value`` within ``group_by`` (ties share, gaps follow).

    NULL values count as the largest: first under DESC, last under ASC. A
    window over the group would sort a hot group in one task, so the rank is
    computed from the counts of distinct (group, value) pairs:

    1. the counts are range-partitioned by group and value. The cuts follow
       the data, so an outlier or a large group does not unbalance them;
    2. they are stored once with their partition, so that a task that is run
       again after a lost executor sees the same cuts;
    3. a row's rank is 1 + the rows of its group in earlier partitions + the
       rows in its own partition with an earlier value;
    4. the ranks are joined back on (group, value).
    """
    direction = order_by.upper()
    if direction not in ("ASC", "DESC"):
        raise ValueError("order_by must be 'ASC' or 'DESC'")
    v = F.col(value).cast("double")
    key = -v if direction == "DESC" else v
    odd = F.when(v.isNull(), 2).when(F.isnan(v), 1).otherwise(0)
    counts = (df.groupBy(F.col(group_by).alias("__g"), (-odd if direction == "DESC" else odd).alias("__o"),
                         key.alias("__k")).agg(F.count(F.lit(1)).alias("__n")))
    spark = df.sparkSession
    path = f"{run_dir(spark, 'rank')}/counts"
    (counts.repartitionByRange("__g", "__o", "__k").withColumn("__b", F.spark_partition_id())
           .write.parquet(path))
    counts = spark.read.parquet(path)
    earlier = Window.partitionBy("__g").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.groupBy("__g", "__b").agg(F.sum("__n").alias("__bn"))
                     .select(F.col("__g").alias("__og"), F.col("__b").alias("__ob"),
                             F.coalesce(F.sum("__bn").over(earlier), F.lit(0)).alias("__off")))
    before = Window.partitionBy("__g", "__b").orderBy("__o", "__k").rowsBetween(Window.unboundedPreceding, -1)
    within = counts.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    ranks = (within.join(offsets, F.col("__g").eqNullSafe(F.col("__og")) & (F.col("__b") == F.col("__ob")))
                   .select(F.col("__g").alias("__rg"), F.col("__k").alias("__rk"),
                           (F.col("__off") + F.col("__before") + 1).cast("int").alias(out)))
    joined = df.join(ranks, F.col(group_by).eqNullSafe(F.col("__rg")) & key.eqNullSafe(F.col("__rk")),
                     "left")
    return joined.drop("__rg", "__rk")


def with_running_total(df: DataFrame, order_by: str, value: str, out: str,
                       buckets: int = 256) -> DataFrame:
    """Append ``out`` = sum of ``value`` over the rows with a smaller ``order_by``.

    Rows with an equal ordering value are not included, so on a table with
    one row per distinct value this is "total strictly below". NULL ordering
    values get NULL. Instead of one window over the whole table (one task),
    the numeric ordering values are cut into ``buckets`` equal slices on a
    signed log scale between the global minimum and maximum: each slice is
    accumulated by its own window, and the slice totals (at most ``buckets``
    rows, so safe to broadcast) give each slice its starting offset.
    """
    spark = df.sparkSession
    key = F.col(order_by).cast("double")
    scaled = F.signum(key) * F.log1p(F.abs(key))
    bounds = df.where(key.isNotNull() & ~F.isnan(key)).agg(
        F.min(scaled).alias("lo"), F.max(scaled).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    width = hi - lo
    slice_of = (F.when(F.isnan(key), F.lit(buckets))
                 .when(F.lit(width) > 0,
                       F.least(F.lit(buckets - 1), F.floor((scaled - F.lit(lo)) / F.lit(width) * buckets)))
                 .otherwise(F.lit(0)).cast("int"))
    sliced = df.withColumn("__slice", F.when(key.isNotNull(), slice_of))
    totals = (sliced.where(F.col("__slice").isNotNull())
                    .groupBy(F.col("__slice").alias("__s")).agg(F.sum(value).alias("__t")))
    offsets = totals.select("__s", F.coalesce(F.sum("__t").over(
        Window.orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"))
    within = F.coalesce(F.sum(value).over(
        Window.partitionBy("__slice").orderBy(key).rangeBetween(Window.unboundedPreceding, 0)),
        F.lit(0)) - F.sum(value).over(Window.partitionBy("__slice", key))
    # At most ``buckets`` + 1 slice rows, a fixed bound, so the offsets are broadcast.
    joined = (sliced.withColumn("__within", within)
                    .join(F.broadcast(offsets), F.col("__slice") == F.col("__s"), "left"))
    return (joined.withColumn(out, F.when(key.isNotNull(), (F.col("__off") + F.col("__within")).cast("double")))
                  .drop("__slice", "__s", "__off", "__within"))
