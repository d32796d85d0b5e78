-- Typed monthly card balances; values unchanged.
SELECT
    SK_ID_PREV AS prev_application_id,
    SK_ID_CURR AS user_id,
    MONTHS_BALANCE AS months_balance,
    AMT_BALANCE AS balance,
    AMT_CREDIT_LIMIT_ACTUAL AS credit_limit,
    AMT_TOTAL_RECEIVABLE AS total_receivable,
    AMT_RECEIVABLE_PRINCIPAL AS principal_receivable,
    AMT_RECIVABLE AS receivable,
    AMT_DRAWINGS_ATM_CURRENT AS atm_drawings,
    AMT_DRAWINGS_CURRENT AS total_drawings,
    AMT_DRAWINGS_OTHER_CURRENT AS other_drawings,
    AMT_DRAWINGS_POS_CURRENT AS pos_drawings,
    AMT_INST_MIN_REGULARITY AS min_installment,
    AMT_PAYMENT_CURRENT AS current_payment,
    AMT_PAYMENT_TOTAL_CURRENT AS total_payment,
    CNT_DRAWINGS_ATM_CURRENT AS atm_drawing_count,
    CNT_DRAWINGS_CURRENT AS total_drawing_count,
    CNT_DRAWINGS_OTHER_CURRENT AS other_drawing_count,
    CNT_DRAWINGS_POS_CURRENT AS pos_drawing_count,
    CNT_INSTALMENT_MATURE_CUM AS installments_matured,
    NAME_CONTRACT_STATUS AS contract_status,
    SK_DPD AS days_past_due,
    SK_DPD_DEF AS days_past_due_tolerance,
    current_timestamp AS stg_processed_at
FROM credit_card_balance
