-- Offending rows of every failing data-quality check, tagged by check.
SELECT 'unique_application_id' AS check_name, CAST(SK_ID_CURR AS VARCHAR) AS offending_value, CAST(count(*) AS BIGINT) AS record_count
FROM application_train WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR HAVING count(*) > 1
UNION ALL SELECT 'not_null_application_id', NULL, 1 FROM application_train WHERE SK_ID_CURR IS NULL
UNION ALL SELECT 'not_null_target', NULL, 1 FROM application_train WHERE TARGET IS NULL
UNION ALL SELECT 'accepted_values_target', CAST(TARGET AS VARCHAR), CAST(count(*) AS BIGINT)
FROM application_train WHERE TARGET IS NOT NULL AND TARGET NOT IN (0, 1) GROUP BY TARGET
UNION ALL SELECT 'not_null_bureau_applicant', NULL, 1 FROM bureau WHERE SK_ID_CURR IS NULL
UNION ALL SELECT 'unique_bureau_id', CAST(SK_ID_BUREAU AS VARCHAR), CAST(count(*) AS BIGINT)
FROM bureau WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU HAVING count(*) > 1
UNION ALL SELECT 'not_null_bureau_id', NULL, 1 FROM bureau WHERE SK_ID_BUREAU IS NULL
UNION ALL SELECT 'unique_previous_id', CAST(SK_ID_PREV AS VARCHAR), CAST(count(*) AS BIGINT)
FROM previous_application WHERE SK_ID_PREV IS NOT NULL GROUP BY SK_ID_PREV HAVING count(*) > 1
UNION ALL SELECT 'not_null_previous_id', NULL, 1 FROM previous_application WHERE SK_ID_PREV IS NULL
UNION ALL SELECT 'not_null_previous_applicant', NULL, 1 FROM previous_application WHERE SK_ID_CURR IS NULL
UNION ALL SELECT 'bureau_user_exists', CAST(user_id AS VARCHAR), 1 FROM check_bureau_orphans
UNION ALL SELECT 'positive_amounts', CAST(user_id AS VARCHAR), 1 FROM check_positive_amounts
UNION ALL SELECT 'unique_applications', CAST(user_id AS VARCHAR), record_count FROM check_duplicate_applications
UNION ALL SELECT 'valid_age', CAST(user_id AS VARCHAR), 1 FROM check_age_range
