-- Month-to-month movement of cards between days-past-due buckets (exact repeats once).
WITH rows AS (
    SELECT DISTINCT * FROM credit_card_balance
), bucketed AS (
    SELECT SK_ID_PREV AS card, MONTHS_BALANCE AS month,
           CASE WHEN SK_DPD IS NULL THEN 'unknown' WHEN SK_DPD = 0 THEN 'current'
                WHEN SK_DPD BETWEEN 1 AND 30 THEN 'dpd_1_30' WHEN SK_DPD BETWEEN 31 AND 60 THEN 'dpd_31_60'
                WHEN SK_DPD BETWEEN 61 AND 90 THEN 'dpd_61_90' WHEN SK_DPD > 90 THEN 'dpd_90_plus' END AS bucket
    FROM rows
    WHERE SK_ID_PREV IS NOT NULL AND MONTHS_BALANCE IS NOT NULL
)
SELECT a.bucket AS from_bucket, b.bucket AS to_bucket, CAST(count(*) AS BIGINT) AS transitions
FROM bucketed a JOIN bucketed b ON a.card = b.card AND b.month = a.month + 1
GROUP BY a.bucket, b.bucket
