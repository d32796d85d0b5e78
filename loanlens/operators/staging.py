"""Staging: rename and type the landing tables.

Staging never filters or deduplicates: one output row per landing row,
repeats and NULL keys included. Labels keep their exact text. Each staged
relation ends with ``stg_processed_at``, the run time.

Each table's staging is a column map: (staged name, treatment, source
column). The map is turned into one ``selectExpr`` so the whole projection
is planned in a single call, which keeps planning time low for these wide
selects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from loanlens.functions.expressions import ratio, run_stamp
from loanlens.policy import DAYS_PER_YEAR, NO_DATE_SENTINEL

# Treatments, as SQL over the source column ``{c}``:
LONG = "CAST({c} AS BIGINT)"
DOUBLE = "CAST({c} AS DOUBLE)"
TEXT = "CAST({c} AS STRING)"
FLAG = "TRY_CAST({c} AS BOOLEAN)"                         # 0/1 or Y/N; junk gives NULL
# Decimal numbers and NaN; anything else, infinity and suffixed literals such as 0.5d included, gives NULL.
NUMBER_TEXT = ("CASE WHEN TRIM({c}) RLIKE '^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN])$' "
               "THEN TRY_CAST(TRIM({c}) AS DOUBLE) END")
ZERO_IF_NULL = "COALESCE(CAST({c} AS BIGINT), 0L)"
POSITIVE = "ABS(CAST({c} AS BIGINT))"
YEARS = f"ABS({{c}}) / {DAYS_PER_YEAR}D"
YEARS_EMPLOYED = f"CASE WHEN {{c}} <> {NO_DATE_SENTINEL} THEN ABS({{c}}) / {DAYS_PER_YEAR}D END"

# Application columns (50 with the stamp). has_work_phone comes from
# FLAG_EMP_PHONE and has_home_phone from FLAG_WORK_PHONE.
APPLICATION_MAP = (
    ("user_id", LONG, "SK_ID_CURR"), ("target", LONG, "TARGET"),
    ("contract_type", TEXT, "NAME_CONTRACT_TYPE"), ("gender", TEXT, "CODE_GENDER"),
    ("owns_car", FLAG, "FLAG_OWN_CAR"), ("owns_realty", FLAG, "FLAG_OWN_REALTY"),
    ("num_children", LONG, "CNT_CHILDREN"), ("num_family_members", LONG, "CNT_FAM_MEMBERS"),
    ("annual_income", DOUBLE, "AMT_INCOME_TOTAL"), ("credit_amount", DOUBLE, "AMT_CREDIT"),
    ("loan_annuity", DOUBLE, "AMT_ANNUITY"), ("goods_price", DOUBLE, "AMT_GOODS_PRICE"),
    ("income_type", TEXT, "NAME_INCOME_TYPE"), ("education_type", TEXT, "NAME_EDUCATION_TYPE"),
    ("family_status", TEXT, "NAME_FAMILY_STATUS"), ("housing_type", TEXT, "NAME_HOUSING_TYPE"),
    ("age_years", YEARS, "DAYS_BIRTH"), ("years_employed", YEARS_EMPLOYED, "DAYS_EMPLOYED"),
    ("days_since_registration", LONG, "DAYS_REGISTRATION"),
    ("days_since_id_publish", LONG, "DAYS_ID_PUBLISH"),
    ("has_mobile", FLAG, "FLAG_MOBIL"), ("has_work_phone", FLAG, "FLAG_EMP_PHONE"),
    ("has_home_phone", FLAG, "FLAG_WORK_PHONE"), ("mobile_reachable", FLAG, "FLAG_CONT_MOBILE"),
    ("has_email", FLAG, "FLAG_EMAIL"), ("occupation_type", TEXT, "OCCUPATION_TYPE"),
    ("region_rating", LONG, "REGION_RATING_CLIENT"),
    ("region_rating_with_city", LONG, "REGION_RATING_CLIENT_W_CITY"),
    ("region_live_mismatch", LONG, "REG_REGION_NOT_LIVE_REGION"),
    ("region_work_mismatch", LONG, "REG_REGION_NOT_WORK_REGION"),
    ("live_work_mismatch", LONG, "LIVE_REGION_NOT_WORK_REGION"),
    ("city_live_mismatch", LONG, "REG_CITY_NOT_LIVE_CITY"),
    ("city_work_mismatch", LONG, "REG_CITY_NOT_WORK_CITY"),
    ("city_work_live_mismatch", LONG, "LIVE_CITY_NOT_WORK_CITY"),
    ("organization_type", TEXT, "ORGANIZATION_TYPE"),
    ("ext_source_1", NUMBER_TEXT, "EXT_SOURCE_1"), ("ext_source_2", NUMBER_TEXT, "EXT_SOURCE_2"),
    ("ext_source_3", NUMBER_TEXT, "EXT_SOURCE_3"),
    ("application_weekday", TEXT, "WEEKDAY_APPR_PROCESS_START"),
    ("application_hour", LONG, "HOUR_APPR_PROCESS_START"),
    ("bureau_inquiries_hour", ZERO_IF_NULL, "AMT_REQ_CREDIT_BUREAU_HOUR"),
    ("bureau_inquiries_day", ZERO_IF_NULL, "AMT_REQ_CREDIT_BUREAU_DAY"),
    ("bureau_inquiries_week", ZERO_IF_NULL, "AMT_REQ_CREDIT_BUREAU_WEEK"),
    ("bureau_inquiries_month", ZERO_IF_NULL, "AMT_REQ_CREDIT_BUREAU_MON"),
    ("bureau_inquiries_quarter", ZERO_IF_NULL, "AMT_REQ_CREDIT_BUREAU_QRT"),
    ("bureau_inquiries_year", ZERO_IF_NULL, "AMT_REQ_CREDIT_BUREAU_YEAR"),
    ("doc_3_provided", FLAG, "FLAG_DOCUMENT_3"), ("doc_6_provided", FLAG, "FLAG_DOCUMENT_6"),
    ("doc_8_provided", FLAG, "FLAG_DOCUMENT_8"),
)

# External credits (18 with the stamp); opening and closing offsets made positive.
BUREAU_MAP = (
    ("user_id", LONG, "SK_ID_CURR"), ("bureau_credit_id", LONG, "SK_ID_BUREAU"),
    ("credit_status", TEXT, "CREDIT_ACTIVE"), ("credit_currency", TEXT, "CREDIT_CURRENCY"),
    ("credit_type", TEXT, "CREDIT_TYPE"), ("days_since_credit", POSITIVE, "DAYS_CREDIT"),
    ("days_until_credit_end", LONG, "DAYS_CREDIT_ENDDATE"),
    ("days_since_credit_closed", POSITIVE, "DAYS_ENDDATE_FACT"),
    ("days_since_credit_update", LONG, "DAYS_CREDIT_UPDATE"),
    ("days_overdue", LONG, "CREDIT_DAY_OVERDUE"),
    ("max_overdue_amount", DOUBLE, "AMT_CREDIT_MAX_OVERDUE"),
    ("num_times_prolonged", LONG, "CNT_CREDIT_PROLONG"),
    ("total_credit_amount", DOUBLE, "AMT_CREDIT_SUM"), ("current_debt", DOUBLE, "AMT_CREDIT_SUM_DEBT"),
    ("credit_limit", DOUBLE, "AMT_CREDIT_SUM_LIMIT"),
    ("overdue_amount", DOUBLE, "AMT_CREDIT_SUM_OVERDUE"), ("annuity", DOUBLE, "AMT_ANNUITY"),
)

# Earlier applications (33 typed columns; three ratios and the stamp follow).
# Day offsets keep their sign and the 365243 value; the last-application flag
# stays text.
PREVIOUS_MAP = (
    ("prev_application_id", LONG, "SK_ID_PREV"), ("user_id", LONG, "SK_ID_CURR"),
    ("contract_type", TEXT, "NAME_CONTRACT_TYPE"), ("product_type", TEXT, "NAME_PRODUCT_TYPE"),
    ("annuity", DOUBLE, "AMT_ANNUITY"), ("requested_amount", DOUBLE, "AMT_APPLICATION"),
    ("approved_credit", DOUBLE, "AMT_CREDIT"), ("down_payment", DOUBLE, "AMT_DOWN_PAYMENT"),
    ("goods_price", DOUBLE, "AMT_GOODS_PRICE"), ("contract_status", TEXT, "NAME_CONTRACT_STATUS"),
    ("is_last_application", TEXT, "FLAG_LAST_APPL_PER_CONTRACT"),
    ("is_last_in_day", LONG, "NFLAG_LAST_APPL_IN_DAY"),
    ("down_payment_rate", DOUBLE, "RATE_DOWN_PAYMENT"),
    ("interest_rate_primary", NUMBER_TEXT, "RATE_INTEREST_PRIMARY"),
    ("interest_rate_privileged", NUMBER_TEXT, "RATE_INTEREST_PRIVILEGED"),
    ("loan_purpose", TEXT, "NAME_CASH_LOAN_PURPOSE"), ("goods_category", TEXT, "NAME_GOODS_CATEGORY"),
    ("client_type", TEXT, "NAME_CLIENT_TYPE"), ("accompanying_type", TEXT, "NAME_TYPE_SUITE"),
    ("portfolio", TEXT, "NAME_PORTFOLIO"), ("seller_industry", TEXT, "NAME_SELLER_INDUSTRY"),
    ("seller_area", LONG, "SELLERPLACE_AREA"), ("product_combination", TEXT, "PRODUCT_COMBINATION"),
    ("application_weekday", TEXT, "WEEKDAY_APPR_PROCESS_START"),
    ("application_hour", LONG, "HOUR_APPR_PROCESS_START"),
    ("days_since_decision", LONG, "DAYS_DECISION"), ("term_months", LONG, "CNT_PAYMENT"),
    ("days_first_drawing", DOUBLE, "DAYS_FIRST_DRAWING"), ("days_first_due", DOUBLE, "DAYS_FIRST_DUE"),
    ("days_last_due_first_version", DOUBLE, "DAYS_LAST_DUE_1ST_VERSION"),
    ("days_last_due", DOUBLE, "DAYS_LAST_DUE"), ("days_termination", DOUBLE, "DAYS_TERMINATION"),
    ("insurance_requested", LONG, "NFLAG_INSURED_ON_APPROVAL"),
)

# Monthly card balances (24 with the stamp); values unchanged.
CARD_BALANCE_MAP = (
    ("prev_application_id", LONG, "SK_ID_PREV"), ("user_id", LONG, "SK_ID_CURR"),
    ("months_balance", LONG, "MONTHS_BALANCE"), ("balance", DOUBLE, "AMT_BALANCE"),
    ("credit_limit", DOUBLE, "AMT_CREDIT_LIMIT_ACTUAL"),
    ("total_receivable", DOUBLE, "AMT_TOTAL_RECEIVABLE"),
    ("principal_receivable", DOUBLE, "AMT_RECEIVABLE_PRINCIPAL"),
    ("receivable", DOUBLE, "AMT_RECIVABLE"), ("atm_drawings", DOUBLE, "AMT_DRAWINGS_ATM_CURRENT"),
    ("total_drawings", DOUBLE, "AMT_DRAWINGS_CURRENT"),
    ("other_drawings", DOUBLE, "AMT_DRAWINGS_OTHER_CURRENT"),
    ("pos_drawings", DOUBLE, "AMT_DRAWINGS_POS_CURRENT"),
    ("min_installment", DOUBLE, "AMT_INST_MIN_REGULARITY"),
    ("current_payment", DOUBLE, "AMT_PAYMENT_CURRENT"),
    ("total_payment", DOUBLE, "AMT_PAYMENT_TOTAL_CURRENT"),
    ("atm_drawing_count", LONG, "CNT_DRAWINGS_ATM_CURRENT"),
    ("total_drawing_count", LONG, "CNT_DRAWINGS_CURRENT"),
    ("other_drawing_count", LONG, "CNT_DRAWINGS_OTHER_CURRENT"),
    ("pos_drawing_count", LONG, "CNT_DRAWINGS_POS_CURRENT"),
    ("installments_matured", LONG, "CNT_INSTALMENT_MATURE_CUM"),
    ("contract_status", TEXT, "NAME_CONTRACT_STATUS"),
    ("days_past_due", LONG, "SK_DPD"), ("days_past_due_tolerance", LONG, "SK_DPD_DEF"),
)


def _expressions(column_map, keep: tuple[str, ...]) -> list[str]:
    exprs = [f"{treatment.format(c=f'`{src}`')} AS `{out}`" for out, treatment, src in column_map]
    return exprs + [f"`{k}`" for k in keep]


def apply_column_map(raw: DataFrame, column_map, run_ts: Column | None = None,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Project ``raw`` through a column map, then append the stamp and kept columns."""
    staged = raw.selectExpr(*_expressions(column_map, keep))
    stamped = staged.withColumn("stg_processed_at", run_stamp(run_ts))
    if not keep:
        return stamped
    names = [out for out, _, _ in column_map] + ["stg_processed_at", *keep]
    return stamped.select(*names)


def stage_applications(raw: DataFrame, run_ts: Column | None = None,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed application rows (50 columns).

    Ages and tenures become years (``|days| / 365.25``), with the employment
    sentinel 365243 read as "not employed" (NULL). External scores are parsed
    tolerantly, bureau inquiry counts default to 0 and 0/1 flags become
    booleans.
    """
    return apply_column_map(raw, APPLICATION_MAP, run_ts, keep)


def stage_bureau(raw: DataFrame, run_ts: Column | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed external credits (18 columns); opening and closing offsets made positive."""
    return apply_column_map(raw, BUREAU_MAP, run_ts, keep)


def previous_application_ratios(df: DataFrame) -> DataFrame:
    """Per-row ratios of an earlier application, on the staged doubles."""
    return df.withColumns({
        "annuity_to_credit_ratio": ratio("annuity", "approved_credit"),
        "approval_rate": ratio("approved_credit", "requested_amount"),
        "down_payment_rate_goods": ratio("down_payment", "goods_price"),
    })


def stage_previous_applications(raw: DataFrame, run_ts: Column | None = None,
                                keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed earlier applications (37 columns), interest rates parsed, three ratios added."""
    staged = previous_application_ratios(raw.selectExpr(*_expressions(PREVIOUS_MAP, keep)))
    stamped = staged.withColumn("stg_processed_at", run_stamp(run_ts))
    if not keep:
        return stamped
    return stamped.select(*[c for c in stamped.columns if c not in keep], *keep)


def stage_card_balances(raw: DataFrame, run_ts: Column | None = None,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed monthly card balances (24 columns); values unchanged."""
    return apply_column_map(raw, CARD_BALANCE_MAP, run_ts, keep)


__all__ = [
    "stage_applications", "stage_bureau", "stage_previous_applications",
    "stage_card_balances", "previous_application_ratios", "apply_column_map",
    "APPLICATION_MAP", "BUREAU_MAP", "PREVIOUS_MAP", "CARD_BALANCE_MAP",
]
