-- Typed external credits; opening and closing offsets made positive.
SELECT
    SK_ID_CURR AS user_id,
    SK_ID_BUREAU AS bureau_credit_id,
    CREDIT_ACTIVE AS credit_status,
    CREDIT_CURRENCY AS credit_currency,
    CREDIT_TYPE AS credit_type,
    abs(DAYS_CREDIT) AS days_since_credit,
    DAYS_CREDIT_ENDDATE AS days_until_credit_end,
    abs(DAYS_ENDDATE_FACT) AS days_since_credit_closed,
    DAYS_CREDIT_UPDATE AS days_since_credit_update,
    CREDIT_DAY_OVERDUE AS days_overdue,
    AMT_CREDIT_MAX_OVERDUE AS max_overdue_amount,
    CNT_CREDIT_PROLONG AS num_times_prolonged,
    AMT_CREDIT_SUM AS total_credit_amount,
    AMT_CREDIT_SUM_DEBT AS current_debt,
    AMT_CREDIT_SUM_LIMIT AS credit_limit,
    AMT_CREDIT_SUM_OVERDUE AS overdue_amount,
    AMT_ANNUITY AS annuity,
    current_timestamp AS stg_processed_at
FROM bureau
