-- Each external credit's share of its applicant's total external credit amount.
SELECT user_id, bureau_credit_id, total_credit_amount,
       total_credit_amount / nullif(sum(total_credit_amount) OVER (PARTITION BY user_id), 0) AS credit_share
FROM int_bureau_metrics
