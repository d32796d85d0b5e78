"""Each quality check finds the violations planted for it, and only those.

Violations are planted (made up for the test) into a copy of the sf0.001
landing tables: repeated keys, NULL keys, a bad TARGET, an orphan bureau
row, a non-positive amount, out-of-range ages at and beyond the limits, a
repeated card month and an unknown card.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanlens.operators import quality as dq
from loanlens.plans.layers import processing_relations
from loanlens.sources.landing import scan_all


@pytest.fixture(scope="module")
def clean_and_dirty(spark, sf0001):
    clean = scan_all(spark, sf0001)
    apps, bureau, prev, cards = (clean["application_train"], clean["bureau"],
                                 clean["previous_application"], clean["credit_card_balance"])
    # Work on a cleaned base so that every reported row is a planted one.
    apps = (apps.where("SK_ID_CURR IS NOT NULL AND TARGET IN (0, 1)")
                .dropDuplicates(["SK_ID_CURR"])
                .withColumn("AMT_INCOME_TOTAL", F.lit(100000.0))
                .withColumn("AMT_CREDIT", F.lit(200000.0))
                .withColumn("AMT_ANNUITY", F.lit(10000.0))
                .withColumn("DAYS_BIRTH", F.lit(-12000).cast("bigint")))
    ids = [r[0] for r in apps.select("SK_ID_CURR").orderBy("SK_ID_CURR").limit(6).collect()]
    bureau = (bureau.where("SK_ID_CURR IS NOT NULL AND SK_ID_BUREAU IS NOT NULL")
                    .dropDuplicates(["SK_ID_BUREAU"])
                    .join(apps.select("SK_ID_CURR"), "SK_ID_CURR", "left_semi"))
    prev = prev.where("SK_ID_PREV IS NOT NULL AND SK_ID_CURR IS NOT NULL").dropDuplicates(["SK_ID_PREV"])
    cards = (cards.dropDuplicates(["SK_ID_PREV", "MONTHS_BALANCE"])
                  .where("SK_ID_PREV IS NOT NULL")
                  .join(prev.select("SK_ID_PREV"), "SK_ID_PREV", "left_semi"))
    base = {"application_train": apps, "bureau": bureau, "previous_application": prev,
            "credit_card_balance": cards}

    def edit(df, key, value, **changes):
        row = df.where(F.col(key) == value)
        for col, v in changes.items():
            row = row.withColumn(col, F.lit(v).cast(dict(df.dtypes)[col]))
        return row

    dirty_apps = (apps
        .unionByName(edit(apps, "SK_ID_CURR", ids[0]))                           # repeated id
        .unionByName(edit(apps, "SK_ID_CURR", ids[1], SK_ID_CURR=None))         # NULL id twice
        .unionByName(edit(apps, "SK_ID_CURR", ids[1], SK_ID_CURR=None))
        .unionByName(edit(apps, "SK_ID_CURR", ids[2], SK_ID_CURR=9_000_000_001, TARGET=2))
        .unionByName(edit(apps, "SK_ID_CURR", ids[3], SK_ID_CURR=9_000_000_002, TARGET=None))
        .unionByName(edit(apps, "SK_ID_CURR", ids[4], SK_ID_CURR=9_000_000_003, AMT_CREDIT=0.0))
        .unionByName(edit(apps, "SK_ID_CURR", ids[5], SK_ID_CURR=9_000_000_004, DAYS_BIRTH=-6574))
        .unionByName(edit(apps, "SK_ID_CURR", ids[5], SK_ID_CURR=9_000_000_005, DAYS_BIRTH=-6575))
        .unionByName(edit(apps, "SK_ID_CURR", ids[5], SK_ID_CURR=9_000_000_006, DAYS_BIRTH=-36525))
        .unionByName(edit(apps, "SK_ID_CURR", ids[5], SK_ID_CURR=9_000_000_007, DAYS_BIRTH=-36526)))
    one_bureau = bureau.orderBy("SK_ID_BUREAU").limit(1)
    dirty_bureau = (bureau.unionByName(one_bureau)                                    # repeated credit
                          .unionByName(one_bureau.withColumn("SK_ID_BUREAU", F.lit(None).cast("bigint")))
                          .unionByName(one_bureau.withColumn("SK_ID_BUREAU", F.lit(8_000_000_001))
                                                 .withColumn("SK_ID_CURR", F.lit(-5).cast("bigint"))))
    one_card = cards.orderBy("SK_ID_PREV", "MONTHS_BALANCE").limit(1)
    dirty_cards = (cards.unionByName(one_card)                                        # repeated month
                        .unionByName(one_card.withColumn("SK_ID_PREV", F.lit(7_000_000_001))))
    dirty = {"application_train": dirty_apps, "bureau": dirty_bureau,
             "previous_application": prev, "credit_card_balance": dirty_cards}
    return base, dirty, ids


def _report(landing):
    rel = processing_relations(landing)
    return {r["check_name"]: r["failures"]
            for r in dq.quality_report(rel.landing, rel["stg_applications"], rel["stg_bureau"]).collect()}


def test_clean_base_passes_every_check(clean_and_dirty):
    base, _, _ = clean_and_dirty
    assert all(v == 0 for v in _report(base).values()), _report(base)


def test_each_check_finds_its_planted_rows(clean_and_dirty):
    _, dirty, ids = clean_and_dirty
    report = _report(dirty)
    assert report == {
        "unique_application_id": 1, "not_null_application_id": 2, "not_null_target": 1,
        "accepted_values_target": 1, "not_null_bureau_applicant": 0, "unique_bureau_id": 1,
        "not_null_bureau_id": 1, "unique_previous_id": 0, "not_null_previous_id": 0,
        "not_null_previous_applicant": 0, "bureau_user_exists": 1, "positive_amounts": 1,
        "unique_applications": 2, "valid_age": 2,
    }
    rel = processing_relations(dirty)
    ages = sorted(r["user_id"] for r in dq.check_age_range(rel["stg_applications"]).collect())
    assert ages == [9_000_000_004, 9_000_000_007]
    orphans = [tuple(r) for r in dq.check_bureau_orphans(rel["stg_bureau"], rel["stg_applications"]).collect()]
    assert orphans == [(-5, 8_000_000_001)]
    cards = dirty["credit_card_balance"]
    assert [r["prev_application_id"] for r in
            dq.check_card_orphans(dirty["previous_application"], cards).collect()] == [7_000_000_001]
    dup = dq.check_duplicate_card_months(cards).collect()
    assert len(dup) == 1 and dup[0]["record_count"] == 2 and dup[0]["distinct_versions"] == 1
    keys = {(r["table_name"], r["key_value"]) for r in dq.check_unique_keys(dirty).collect()}
    assert ("application_train", ids[0]) in keys and len(keys) == 2


def test_report_selection_and_stored_failures(spark, clean_and_dirty):
    import tempfile

    _, dirty, _ = clean_and_dirty
    rel = processing_relations(dirty)
    chosen = ("valid_age", "unique_bureau_id", "not_null_target")
    store_at = tempfile.mkdtemp(prefix="failures-") + "/rows"
    report = {r["check_name"]: (r["failures"], r["status"]) for r in
              dq.quality_report(rel.landing, rel["stg_applications"], rel["stg_bureau"],
                                select=chosen, store_at=store_at).collect()}
    assert report == {"valid_age": (2, "fail"), "unique_bureau_id": (1, "fail"),
                      "not_null_target": (1, "fail")}
    stored = spark.read.parquet(store_at)
    assert {r["check_name"] for r in stored.select("check_name").distinct().collect()} == set(chosen)
    assert stored.count() == 4
    with pytest.raises(ValueError):
        dq.failing_rows(rel.landing, rel["stg_applications"], rel["stg_bureau"], ("no_such_check",))


def test_clean_tables_store_no_failing_rows(spark, sf0001):
    """Tables cut down to rows that pass every check: nothing fails, is stored or breaks."""
    import tempfile

    from pyspark.sql import functions as F

    from loanlens import jobs
    from loanlens.sources.landing import scan_all
    clean = tempfile.mkdtemp(prefix="clean-")
    tables = scan_all(spark, sf0001)
    apps = tables["application_train"].where(
        "TARGET IN (0, 1) AND AMT_INCOME_TOTAL > 0 AND AMT_CREDIT > 0 AND AMT_ANNUITY > 0 AND "
        "DAYS_BIRTH BETWEEN -36000 AND -7000").dropDuplicates(["SK_ID_CURR"]).where("SK_ID_CURR IS NOT NULL")
    ids = apps.select("SK_ID_CURR")
    tables["application_train"] = apps
    tables["bureau"] = tables["bureau"].dropDuplicates(["SK_ID_BUREAU"]).where(
        F.col("SK_ID_BUREAU").isNotNull()).join(ids, "SK_ID_CURR", "left_semi")
    tables["previous_application"] = tables["previous_application"].dropDuplicates(["SK_ID_PREV"]).where(
        "SK_ID_PREV IS NOT NULL AND SK_ID_CURR IS NOT NULL")
    for name, frame in tables.items():
        frame.write.parquet(f"{clean}/{name}.parquet")
    assert jobs.quality_failure_rows(spark, clean).count() == 0
    assert {r["status"] for r in jobs.run_quality_tests(spark, clean).collect()} == {"pass"}
    rel = jobs.relations(spark, clean)
    from loanlens.operators.quality import quality_report
    stored = quality_report(rel.landing, rel["stg_applications"], rel["stg_bureau"], store_at=f"{clean}/failures")
    assert {r["failures"] for r in stored.collect()} == {0} and stored.count() == 14


def test_quality_counts_read_each_table_once(spark, sf0001):
    from loanlens import jobs
    plan = jobs.run_quality_tests(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 3
