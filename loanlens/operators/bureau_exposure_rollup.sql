-- External credit exposure by type and status, with subtotals per type and a grand total.
SELECT CASE grouping(credit_type, credit_status) WHEN 0 THEN 'type_status' WHEN 1 THEN 'type' ELSE 'all' END AS grouping_level,
       credit_type, credit_status, CAST(count(*) AS BIGINT) AS credits,
       CAST(count(DISTINCT user_id) AS BIGINT) AS applicants,
       sum(total_credit_amount) AS total_credit, sum(current_debt) AS total_debt, sum(overdue_amount) AS total_overdue
FROM int_bureau_metrics
GROUP BY ROLLUP (credit_type, credit_status)
