-- Card utilization per applicant weighted by credit limit.
SELECT user_id,
       sum(utilization_ratio * credit_limit) / nullif(sum(credit_limit), 0) AS weighted_utilization,
       sum(credit_limit) AS total_limit
FROM int_credit_card_metrics
GROUP BY user_id
