-- Age of every landing batch at 2027-01-08 00:00:00 UTC in calendar boundaries crossed.
WITH batches AS (
    SELECT 'application_train' AS table_name, _loaded_at, count(*) AS row_count FROM application_train GROUP BY _loaded_at
    UNION ALL SELECT 'bureau', _loaded_at, count(*) FROM bureau GROUP BY _loaded_at
    UNION ALL SELECT 'previous_application', _loaded_at, count(*) FROM previous_application GROUP BY _loaded_at
    UNION ALL SELECT 'credit_card_balance', _loaded_at, count(*) FROM credit_card_balance GROUP BY _loaded_at
), utc AS (
    SELECT table_name, timezone('UTC', _loaded_at) AS loaded_at, row_count,
           TIMESTAMP '2027-01-08 00:00:00' AS as_of
    FROM batches
)
SELECT table_name, loaded_at, CAST(row_count AS BIGINT) AS row_count,
       CAST(date_diff('day', CAST(loaded_at AS DATE), CAST(as_of AS DATE)) AS BIGINT) AS days_diff,
       CAST(date_diff('day', CAST(date_trunc('week', loaded_at) AS DATE), CAST(date_trunc('week', as_of) AS DATE)) / 7 AS BIGINT) AS weeks_diff,
       CAST((year(as_of) * 12 + month(as_of)) - (year(loaded_at) * 12 + month(loaded_at)) AS BIGINT) AS months_diff,
       CAST(year(as_of) - year(loaded_at) AS BIGINT) AS years_diff
FROM utc
