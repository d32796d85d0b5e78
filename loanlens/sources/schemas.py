"""Declared columns of the four landing tables.

The landing tables keep the source system's upper-case column names. Each
declaration lists every column a loader must deliver, in source order, with
its Spark type; every landing table also carries ``_loaded_at``, the time its
batch was landed.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOADED_AT = "_loaded_at"

_L, _D, _S = "bigint", "double", "string"

# application_train: one row per loan application.
APPLICATION_COLUMNS: tuple[tuple[str, str], ...] = (
    ("SK_ID_CURR", _L), ("TARGET", _L), ("NAME_CONTRACT_TYPE", _S), ("CODE_GENDER", _S),
    ("FLAG_OWN_CAR", _S), ("FLAG_OWN_REALTY", _S), ("CNT_CHILDREN", _L),
    ("AMT_INCOME_TOTAL", _D), ("AMT_CREDIT", _D), ("AMT_ANNUITY", _D), ("AMT_GOODS_PRICE", _D),
    ("NAME_INCOME_TYPE", _S), ("NAME_EDUCATION_TYPE", _S), ("NAME_FAMILY_STATUS", _S),
    ("NAME_HOUSING_TYPE", _S), ("DAYS_BIRTH", _L), ("DAYS_EMPLOYED", _L),
    ("DAYS_REGISTRATION", _L), ("DAYS_ID_PUBLISH", _L), ("FLAG_MOBIL", _L),
    ("FLAG_EMP_PHONE", _L), ("FLAG_WORK_PHONE", _L), ("FLAG_CONT_MOBILE", _L), ("FLAG_EMAIL", _L),
    ("OCCUPATION_TYPE", _S), ("CNT_FAM_MEMBERS", _L), ("REGION_RATING_CLIENT", _L),
    ("REGION_RATING_CLIENT_W_CITY", _L), ("WEEKDAY_APPR_PROCESS_START", _S),
    ("HOUR_APPR_PROCESS_START", _L), ("REG_REGION_NOT_LIVE_REGION", _L),
    ("REG_REGION_NOT_WORK_REGION", _L), ("LIVE_REGION_NOT_WORK_REGION", _L),
    ("REG_CITY_NOT_LIVE_CITY", _L), ("REG_CITY_NOT_WORK_CITY", _L),
    ("LIVE_CITY_NOT_WORK_CITY", _L), ("ORGANIZATION_TYPE", _S), ("EXT_SOURCE_1", _S),
    ("EXT_SOURCE_2", _S), ("EXT_SOURCE_3", _S), ("EXT_SOURCE_SCORE", _D),
    *((f"FLAG_DOCUMENT_{i}", _L) for i in range(2, 22)),
    ("AMT_REQ_CREDIT_BUREAU_HOUR", _L), ("AMT_REQ_CREDIT_BUREAU_DAY", _L),
    ("AMT_REQ_CREDIT_BUREAU_WEEK", _L), ("AMT_REQ_CREDIT_BUREAU_MON", _L),
    ("AMT_REQ_CREDIT_BUREAU_QRT", _L), ("AMT_REQ_CREDIT_BUREAU_YEAR", _L),
)

# bureau: one row per external credit reported by other lenders.
BUREAU_COLUMNS: tuple[tuple[str, str], ...] = (
    ("SK_ID_CURR", _L), ("SK_ID_BUREAU", _L), ("CREDIT_ACTIVE", _S), ("CREDIT_CURRENCY", _S),
    ("CREDIT_TYPE", _S), ("DAYS_CREDIT", _L), ("CREDIT_DAY_OVERDUE", _L),
    ("DAYS_CREDIT_ENDDATE", _L), ("DAYS_ENDDATE_FACT", _L), ("AMT_CREDIT_MAX_OVERDUE", _D),
    ("CNT_CREDIT_PROLONG", _L), ("AMT_CREDIT_SUM", _D), ("AMT_CREDIT_SUM_DEBT", _D),
    ("AMT_CREDIT_SUM_LIMIT", _D), ("AMT_CREDIT_SUM_OVERDUE", _D), ("DAYS_CREDIT_UPDATE", _L),
    ("AMT_ANNUITY", _D),
)

# previous_application: one row per earlier application with this lender.
PREVIOUS_COLUMNS: tuple[tuple[str, str], ...] = (
    ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("NAME_CONTRACT_TYPE", _S), ("NAME_PRODUCT_TYPE", _S),
    ("AMT_APPLICATION", _D), ("AMT_CREDIT", _D), ("AMT_ANNUITY", _D), ("AMT_DOWN_PAYMENT", _D),
    ("AMT_GOODS_PRICE", _D), ("NAME_CONTRACT_STATUS", _S), ("FLAG_LAST_APPL_PER_CONTRACT", _S),
    ("NFLAG_LAST_APPL_IN_DAY", _L), ("RATE_DOWN_PAYMENT", _D), ("RATE_INTEREST_PRIMARY", _S),
    ("RATE_INTEREST_PRIVILEGED", _S), ("NAME_CASH_LOAN_PURPOSE", _S), ("NAME_GOODS_CATEGORY", _S),
    ("NAME_CLIENT_TYPE", _S), ("NAME_TYPE_SUITE", _S), ("NAME_PORTFOLIO", _S),
    ("NAME_SELLER_INDUSTRY", _S), ("SELLERPLACE_AREA", _L), ("PRODUCT_COMBINATION", _S),
    ("NAME_YIELD_GROUP", _S), ("WEEKDAY_APPR_PROCESS_START", _S), ("HOUR_APPR_PROCESS_START", _L),
    ("DAYS_DECISION", _L), ("CNT_PAYMENT", _L), ("DAYS_FIRST_DRAWING", _D), ("DAYS_FIRST_DUE", _D),
    ("DAYS_LAST_DUE_1ST_VERSION", _D), ("DAYS_LAST_DUE", _D), ("DAYS_TERMINATION", _D),
    ("NFLAG_INSURED_ON_APPROVAL", _L),
)

# credit_card_balance: one row per card per month.
CARD_BALANCE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("SK_ID_PREV", _L), ("SK_ID_CURR", _L), ("MONTHS_BALANCE", _L), ("AMT_CREDIT_LIMIT_ACTUAL", _D),
    ("AMT_BALANCE", _D), ("AMT_INST_MIN_REGULARITY", _D), ("AMT_RECEIVABLE_PRINCIPAL", _D),
    ("AMT_RECIVABLE", _D), ("AMT_TOTAL_RECEIVABLE", _D), ("AMT_DRAWINGS_ATM_CURRENT", _D),
    ("AMT_DRAWINGS_CURRENT", _D), ("AMT_DRAWINGS_OTHER_CURRENT", _D), ("AMT_DRAWINGS_POS_CURRENT", _D),
    ("AMT_PAYMENT_CURRENT", _D), ("AMT_PAYMENT_TOTAL_CURRENT", _D), ("CNT_DRAWINGS_ATM_CURRENT", _L),
    ("CNT_DRAWINGS_CURRENT", _L), ("CNT_DRAWINGS_OTHER_CURRENT", _L), ("CNT_DRAWINGS_POS_CURRENT", _L),
    ("CNT_INSTALMENT_MATURE_CUM", _L), ("NAME_CONTRACT_STATUS", _S), ("SK_DPD", _L), ("SK_DPD_DEF", _L),
)

APPLICATIONS = "application_train"
BUREAU = "bureau"
PREVIOUS = "previous_application"
CARD_BALANCES = "credit_card_balance"

LANDING_TABLES: dict[str, tuple[tuple[str, str], ...]] = {
    APPLICATIONS: APPLICATION_COLUMNS,
    BUREAU: BUREAU_COLUMNS,
    PREVIOUS: PREVIOUS_COLUMNS,
    CARD_BALANCES: CARD_BALANCE_COLUMNS,
}

# Source keys whose values must be unique, and columns that must be filled.
UNIQUE_KEYS = ((APPLICATIONS, "SK_ID_CURR"), (BUREAU, "SK_ID_BUREAU"), (PREVIOUS, "SK_ID_PREV"))
NOT_NULL_KEYS = (
    (APPLICATIONS, "SK_ID_CURR"), (APPLICATIONS, "TARGET"), (BUREAU, "SK_ID_CURR"),
    (BUREAU, "SK_ID_BUREAU"), (PREVIOUS, "SK_ID_PREV"), (PREVIOUS, "SK_ID_CURR"),
)


SPARK_TYPES = {_L: T.LongType(), _D: T.DoubleType(), _S: T.StringType()}


def landing_schema(table: str) -> T.StructType:
    """Full landing schema, ``_loaded_at`` included."""
    fields = [T.StructField(name, SPARK_TYPES[kind], True) for name, kind in LANDING_TABLES[table]]
    fields.append(T.StructField(LOADED_AT, T.TimestampType(), True))
    return T.StructType(fields)


def landing_columns(table: str) -> list[str]:
    return [name for name, _ in LANDING_TABLES[table]] + [LOADED_AT]
