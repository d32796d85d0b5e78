-- TARGET values other than 0 and 1, with their row counts.
SELECT TARGET AS target_value, CAST(count(*) AS BIGINT) AS record_count
FROM application_train
WHERE TARGET IS NOT NULL AND TARGET NOT IN (0, 1)
GROUP BY TARGET
