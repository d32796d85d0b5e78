-- Labels of a string column that differ only in case or surrounding white space.
WITH long AS (
    SELECT 'application_train' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM application_train) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL
    SELECT 'bureau' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM bureau) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL
    SELECT 'previous_application' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM previous_application) ON COLUMNS(*) INTO NAME column_name VALUE value)
    UNION ALL
    SELECT 'credit_card_balance' AS table_name, column_name, value FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM credit_card_balance) ON COLUMNS(*) INTO NAME column_name VALUE value)
), text_columns AS (
    SELECT 'application_train' AS table_name, column_name, column_type FROM (DESCRIBE application_train)
    UNION ALL
    SELECT 'bureau' AS table_name, column_name, column_type FROM (DESCRIBE bureau)
    UNION ALL
    SELECT 'previous_application' AS table_name, column_name, column_type FROM (DESCRIBE previous_application)
    UNION ALL
    SELECT 'credit_card_balance' AS table_name, column_name, column_type FROM (DESCRIBE credit_card_balance)
), counted AS (
    SELECT l.table_name, l.column_name, l.value AS raw_value,
           lower(regexp_replace(l.value, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) AS canonical_value,
           CAST(count(*) AS BIGINT) AS record_count
    FROM long l
    JOIN text_columns c ON l.table_name = c.table_name AND l.column_name = c.column_name
    WHERE c.column_type = 'VARCHAR'
    GROUP BY l.table_name, l.column_name, l.value
)
SELECT * FROM counted c
WHERE (SELECT count(*) FROM counted d WHERE d.table_name = c.table_name AND d.column_name = c.column_name
       AND d.canonical_value = c.canonical_value) > 1
