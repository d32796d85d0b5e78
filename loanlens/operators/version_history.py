"""Every landed version of an application with the time in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.sources.schemas import LOADED_AT


def version_history(rows: DataFrame, key: str = "SK_ID_CURR") -> DataFrame:
    """One row per version, with all columns but the load time, ``valid_from`` and ``valid_to``.

    A version is one content that landed at one of its key's load times or at
    several that follow each other directly. It ends at the key's next load
    time and is current (NULL) without one. Rows without a key are left out.
    """
    content = [name for name in rows.columns if name != LOADED_AT]
    loads = Window.partitionBy(key).orderBy(LOADED_AT)
    landed = (rows.where(F.col(key).isNotNull()).dropDuplicates()
                  .withColumn("__load", F.dense_rank().over(loads)))
    following = Window.partitionBy(key).orderBy("__load").rangeBetween(1, 1)
    landed = landed.withColumn("__next", F.min(LOADED_AT).over(following))
    same = Window.partitionBy(*[F.col(f"`{name}`") for name in content]).orderBy("__load")
    runs = landed.withColumn("__run", F.col("__load") - F.row_number().over(same))
    return runs.groupBy(*[F.col(f"`{name}`") for name in content], "__run").agg(
        F.min(LOADED_AT).alias("valid_from"), F.max_by("__next", "__load").alias("valid_to")).drop("__run")
