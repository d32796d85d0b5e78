-- Per applicant, the least-squares slope of card utilization over the last twelve months.
SELECT user_id,
       CAST(count(utilization_ratio) AS BIGINT) AS card_months,
       avg(utilization_ratio) AS avg_utilization,
       regr_slope(utilization_ratio, months_balance) AS utilization_slope
FROM int_credit_card_metrics
WHERE months_balance >= -12
GROUP BY user_id
