-- Card utilization and delinquency by month relative to the application.
SELECT months_balance, CAST(count(*) AS BIGINT) AS card_months,
       CAST(count(DISTINCT prev_application_id) AS BIGINT) AS cards,
       avg(utilization_ratio) AS avg_utilization,
       count(*) FILTER (WHERE days_past_due > 0) / count(*) AS overdue_share
FROM int_credit_card_metrics
GROUP BY months_balance
