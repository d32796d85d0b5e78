"""Weight of evidence of feature values, to choose and code features for a scorecard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from loanlens.session import run_dir

NOT_FEATURES = ("user_id", "target", "fct_created_at")
BINS = 10


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = f"{run_dir(frame.sparkSession, 'evidence')}/{name}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def value_counts(features: DataFrame) -> DataFrame:
    """Labelled applications and defaults per feature and value, all features in one pass.

    Numbers are in ``number``, everything else in ``label``.
    """
    def value(name: str) -> Column:
        is_number = isinstance(features.schema[name].dataType, NumericType)
        nothing = F.lit(None)
        return F.struct(F.lit(name).alias("feature"), F.lit(is_number).alias("is_number"),
                        (F.col(name) if is_number else nothing).cast("double").alias("number"),
                        (nothing if is_number else F.col(name)).cast("string").alias("label"))

    names = [name for name in features.columns if name not in NOT_FEATURES]
    values = features.where(F.col("target").isin(0, 1)).select(
        "target", F.inline(F.array(*(value(name) for name in names))))
    return values.groupBy("feature", "is_number", "number", "label").agg(
        F.count(F.lit(1)).alias("applications"), F.sum("target").alias("defaults"))


def tenths(counts: DataFrame) -> DataFrame:
    """The ``bin`` of every number: the tenth of its feature's rows that begins with it; equal values share one.

    The counts are cut into ranges of feature and value, which are stored, so
    that a task that runs again sees the same cuts. The rows below a value are
    those of earlier ranges and those before it in its own.
    """
    ranges = _stored(counts.repartitionByRange("feature", "number").withColumn("range", F.spark_partition_id()), "ranges")
    within = Window.partitionBy("feature", "range").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("feature", "range").agg(F.sum("applications").alias("size")).select(
        "feature", "range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
        F.sum("size").over(Window.partitionBy("feature")).alias("all"))
    below = F.col("before") + F.coalesce("inside", F.lit(0))
    return (ranges.withColumn("inside", F.sum("applications").over(within)).join(sizes, ["feature", "range"])
            .withColumn("bin", F.floor(BINS * below / F.col("all")).cast("string")))


def feature_weight_of_evidence(features: DataFrame) -> DataFrame:
    """Per feature and bin the weight of evidence, and the feature's information value.

    Numbers fall into tenths of their rows, other values are bins of their own,
    and missing values form a bin without a name. Only applications with a
    known outcome count. Half an application is added to each side of every
    bin, so a bin without defaults has a finite weight.
    """
    counts = _stored(value_counts(features), "values")
    missing = F.col("number").isNull() & F.col("label").isNull()
    columns = ["feature", "bin", "applications", "defaults"]
    binned = tenths(counts.where(F.col("is_number") & ~missing)).select(columns).union(
        counts.where(~F.col("is_number") | missing).withColumn("bin", F.col("label")).select(columns))
    bins = _stored(binned.groupBy("feature", "bin").agg(
        F.sum("applications").alias("applications"), F.sum("defaults").alias("defaults")), "bins")
    totals = bins.groupBy("feature").agg(F.count(F.lit(1)).alias("bins"), F.sum("applications").alias("all"),
                                         F.sum("defaults").alias("all_defaults"))

    def smoothed(part: Column, whole: Column) -> Column:
        return (part + 0.5) / (whole + 0.5 * F.col("bins"))

    good = smoothed(F.col("applications") - F.col("defaults"), F.col("all") - F.col("all_defaults"))
    bad = smoothed(F.col("defaults"), F.col("all_defaults"))
    weighed = bins.join(totals, "feature").select(*columns, F.log(good / bad).alias("weight_of_evidence"),
                                                  ((good - bad) * F.log(good / bad)).alias("part"))
    values = weighed.groupBy("feature").agg(F.sum("part").alias("information_value"))
    return weighed.join(values, "feature").select(*columns, "weight_of_evidence", "information_value")
