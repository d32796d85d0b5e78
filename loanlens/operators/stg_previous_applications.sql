-- Typed earlier applications with parsed interest rates and three per-row ratios.
SELECT
    SK_ID_PREV AS prev_application_id,
    SK_ID_CURR AS user_id,
    NAME_CONTRACT_TYPE AS contract_type,
    NAME_PRODUCT_TYPE AS product_type,
    AMT_ANNUITY AS annuity,
    AMT_APPLICATION AS requested_amount,
    AMT_CREDIT AS approved_credit,
    AMT_DOWN_PAYMENT AS down_payment,
    AMT_GOODS_PRICE AS goods_price,
    NAME_CONTRACT_STATUS AS contract_status,
    FLAG_LAST_APPL_PER_CONTRACT AS is_last_application,
    NFLAG_LAST_APPL_IN_DAY AS is_last_in_day,
    RATE_DOWN_PAYMENT AS down_payment_rate,
    TRY_CAST(trim(RATE_INTEREST_PRIMARY) AS DOUBLE) AS interest_rate_primary,
    TRY_CAST(trim(RATE_INTEREST_PRIVILEGED) AS DOUBLE) AS interest_rate_privileged,
    NAME_CASH_LOAN_PURPOSE AS loan_purpose,
    NAME_GOODS_CATEGORY AS goods_category,
    NAME_CLIENT_TYPE AS client_type,
    NAME_TYPE_SUITE AS accompanying_type,
    NAME_PORTFOLIO AS portfolio,
    NAME_SELLER_INDUSTRY AS seller_industry,
    SELLERPLACE_AREA AS seller_area,
    PRODUCT_COMBINATION AS product_combination,
    WEEKDAY_APPR_PROCESS_START AS application_weekday,
    HOUR_APPR_PROCESS_START AS application_hour,
    DAYS_DECISION AS days_since_decision,
    CNT_PAYMENT AS term_months,
    DAYS_FIRST_DRAWING AS days_first_drawing,
    DAYS_FIRST_DUE AS days_first_due,
    DAYS_LAST_DUE_1ST_VERSION AS days_last_due_first_version,
    DAYS_LAST_DUE AS days_last_due,
    DAYS_TERMINATION AS days_termination,
    NFLAG_INSURED_ON_APPROVAL AS insurance_requested,
    CASE WHEN AMT_CREDIT > 0 THEN AMT_ANNUITY / AMT_CREDIT END AS annuity_to_credit_ratio,
    CASE WHEN AMT_APPLICATION > 0 THEN AMT_CREDIT / AMT_APPLICATION END AS approval_rate,
    CASE WHEN AMT_GOODS_PRICE > 0 THEN AMT_DOWN_PAYMENT / AMT_GOODS_PRICE END AS down_payment_rate_goods,
    current_timestamp AS stg_processed_at
FROM previous_application
