-- Row, NULL and exact distinct-value counts of every landing column.
WITH long AS (
    SELECT 'application_train' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM application_train) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL
    SELECT 'bureau' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM bureau) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL
    SELECT 'previous_application' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM previous_application) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL
    SELECT 'credit_card_balance' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM credit_card_balance) ON COLUMNS(*) INTO NAME column_name VALUE value)
), columns_ AS (
    SELECT 'application_train' AS table_name, column_name, column_type FROM (DESCRIBE application_train)
    UNION ALL
    SELECT 'bureau' AS table_name, column_name, column_type FROM (DESCRIBE bureau)
    UNION ALL
    SELECT 'previous_application' AS table_name, column_name, column_type FROM (DESCRIBE previous_application)
    UNION ALL
    SELECT 'credit_card_balance' AS table_name, column_name, column_type FROM (DESCRIBE credit_card_balance)
), sizes AS (
    SELECT 'application_train' AS table_name, count(*) AS n FROM application_train
    UNION ALL
    SELECT 'bureau' AS table_name, count(*) AS n FROM bureau
    UNION ALL
    SELECT 'previous_application' AS table_name, count(*) AS n FROM previous_application
    UNION ALL
    SELECT 'credit_card_balance' AS table_name, count(*) AS n FROM credit_card_balance
), filled AS (
    SELECT table_name, column_name, count(*) AS nonnull, count(DISTINCT value) AS d
    FROM long GROUP BY table_name, column_name
)
SELECT c.table_name, c.column_name, CAST(s.n AS BIGINT) AS row_count,
       CAST(s.n - coalesce(f.nonnull, 0) AS BIGINT) AS null_rows,
       CAST(coalesce(f.d, 0) AS BIGINT) AS distinct_values
FROM columns_ c
JOIN sizes s ON c.table_name = s.table_name
LEFT JOIN filled f ON c.table_name = f.table_name AND c.column_name = f.column_name
