-- Newest monthly snapshot of every card; ties on month go to the latest load.
SELECT prev_application_id, user_id, months_balance, balance, credit_limit, days_past_due, contract_status
FROM (
    SELECT SK_ID_PREV AS prev_application_id, SK_ID_CURR AS user_id, MONTHS_BALANCE AS months_balance,
           AMT_BALANCE AS balance, AMT_CREDIT_LIMIT_ACTUAL AS credit_limit, SK_DPD AS days_past_due,
           NAME_CONTRACT_STATUS AS contract_status,
           row_number() OVER (PARTITION BY SK_ID_PREV ORDER BY MONTHS_BALANCE DESC NULLS LAST,
               _loaded_at DESC NULLS LAST, SK_ID_CURR DESC NULLS LAST, AMT_BALANCE DESC NULLS LAST,
               AMT_CREDIT_LIMIT_ACTUAL DESC NULLS LAST, SK_DPD DESC NULLS LAST,
               NAME_CONTRACT_STATUS DESC NULLS LAST) AS pick
    FROM credit_card_balance
    WHERE SK_ID_PREV IS NOT NULL
) t
WHERE pick = 1
