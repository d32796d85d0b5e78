-- Exact distinct non-NULL applicants per landing table (the estimate must match below 1,000).
SELECT 'application_train' AS table_name, CAST(count(DISTINCT SK_ID_CURR) AS DOUBLE) AS approx_applicants FROM application_train
UNION ALL SELECT 'bureau', count(DISTINCT SK_ID_CURR) FROM bureau
UNION ALL SELECT 'previous_application', count(DISTINCT SK_ID_CURR) FROM previous_application
UNION ALL SELECT 'credit_card_balance', count(DISTINCT SK_ID_CURR) FROM credit_card_balance
