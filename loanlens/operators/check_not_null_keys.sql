-- NULL count of each must-fill source column, zeros included.
SELECT 'application_train' AS table_name, 'SK_ID_CURR' AS column_name, CAST(count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS BIGINT) AS null_rows FROM application_train
UNION ALL SELECT 'application_train', 'TARGET', CAST(count(*) FILTER (WHERE TARGET IS NULL) AS BIGINT) FROM application_train
UNION ALL SELECT 'bureau', 'SK_ID_CURR', CAST(count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS BIGINT) FROM bureau
UNION ALL SELECT 'bureau', 'SK_ID_BUREAU', CAST(count(*) FILTER (WHERE SK_ID_BUREAU IS NULL) AS BIGINT) FROM bureau
UNION ALL SELECT 'previous_application', 'SK_ID_PREV', CAST(count(*) FILTER (WHERE SK_ID_PREV IS NULL) AS BIGINT) FROM previous_application
UNION ALL SELECT 'previous_application', 'SK_ID_CURR', CAST(count(*) FILTER (WHERE SK_ID_CURR IS NULL) AS BIGINT) FROM previous_application
