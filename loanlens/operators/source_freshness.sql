-- Age of each landing table's newest load at 2027-01-08 00:00:00 UTC, graded pass, warn or error.
WITH newest AS (
    SELECT 'application_train' AS table_name, max(_loaded_at) AS max_loaded_at FROM application_train
    UNION ALL SELECT 'bureau', max(_loaded_at) FROM bureau
    UNION ALL SELECT 'previous_application', max(_loaded_at) FROM previous_application
    UNION ALL SELECT 'credit_card_balance', max(_loaded_at) FROM credit_card_balance
), aged AS (
    SELECT table_name, timezone('UTC', max_loaded_at) AS max_loaded_at,
           epoch_us(TIMESTAMP '2027-01-08 00:00:00') - epoch_us(timezone('UTC', max_loaded_at)) AS age_us
    FROM newest
)
SELECT table_name, max_loaded_at, CAST(floor(age_us / 1000000) AS BIGINT) AS age_seconds,
       CASE WHEN max_loaded_at IS NULL OR age_us > 30 * 86400000000 THEN 'error'
            WHEN age_us > 7 * 86400000000 THEN 'warn' ELSE 'pass' END AS status
FROM aged
