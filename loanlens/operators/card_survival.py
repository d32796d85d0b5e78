"""How long cards stay in order, with those still under observation counted correctly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.operators.features import external_score_band

SERIOUS_DAYS = 90


def time_to_card_delinquency(cards: DataFrame, applications: DataFrame) -> DataFrame:
    """Per score band and month of age: cards at risk, those that fell behind, and the share still in order.

    A card whose observation ends leaves the cards at risk without counting as
    in order for good (the Kaplan-Meier estimate). ``applications`` are the
    application metrics; the applicant's lowest external score decides the band.
    Cards are counted per applicant before they meet the bands, so an applicant
    with very many cards joins with few rows.
    """
    month = F.col("MONTHS_BALANCE")
    late = F.min(F.when(F.col("SK_DPD") > SERIOUS_DAYS, month))
    per_card = (cards.where("SK_ID_PREV IS NOT NULL AND SK_ID_CURR IS NOT NULL AND MONTHS_BALANCE IS NOT NULL")
                .groupBy("SK_ID_PREV", "SK_ID_CURR")
                .agg(F.min(month).alias("first"), F.max(month).alias("last"), late.alias("late")))
    ends = (per_card.groupBy("SK_ID_CURR", (F.coalesce("late", "last") - F.col("first")).alias("months_on_book"))
            .agg(F.count(F.lit(1)).alias("ended"), F.count("late").alias("fell_behind")))
    scores = applications.where("user_id IS NOT NULL").groupBy("user_id").agg(F.min("ext_source_avg").alias("ext_source_avg"))
    band = F.when(F.col("ext_source_avg").isNull(), "none").otherwise(external_score_band())
    by_age = (ends.join(scores, F.col("SK_ID_CURR") == F.col("user_id"), "left")
              .groupBy(band.alias("score_band"), "months_on_book")
              .agg(F.sum("ended").alias("ended"), F.sum("fell_behind").alias("fell_behind")))
    # A row per band and age by now.
    ages = Window.partitionBy("score_band").orderBy("months_on_book")
    later = ages.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = ages.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (by_age.withColumn("at_risk", F.sum("ended").over(later))
            .withColumn("stayed", 1 - F.col("fell_behind") / F.col("at_risk"))
            .select("score_band", "months_on_book", "at_risk", "fell_behind",
                    F.product("stayed").over(so_far).alias("share_in_order")))
