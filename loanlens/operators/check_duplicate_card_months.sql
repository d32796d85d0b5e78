-- Card months reported more than once, with the number of distinct versions.
WITH versions AS (
    SELECT *, count(*) AS n
    FROM credit_card_balance
    GROUP BY ALL
)
SELECT SK_ID_PREV AS prev_application_id, MONTHS_BALANCE AS months_balance,
       CAST(sum(n) AS BIGINT) AS record_count, CAST(count(*) AS BIGINT) AS distinct_versions
FROM versions
GROUP BY SK_ID_PREV, MONTHS_BALANCE
HAVING sum(n) > 1
