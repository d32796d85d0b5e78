-- Repeated non-NULL values of the three keyed source columns.
SELECT 'application_train' AS table_name, 'SK_ID_CURR' AS column_name, SK_ID_CURR AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM application_train WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR HAVING count(*) > 1
UNION ALL
SELECT 'bureau', 'SK_ID_BUREAU', SK_ID_BUREAU, CAST(count(*) AS BIGINT)
FROM bureau WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU HAVING count(*) > 1
UNION ALL
SELECT 'previous_application', 'SK_ID_PREV', SK_ID_PREV, CAST(count(*) AS BIGINT)
FROM previous_application WHERE SK_ID_PREV IS NOT NULL GROUP BY SK_ID_PREV HAVING count(*) > 1
