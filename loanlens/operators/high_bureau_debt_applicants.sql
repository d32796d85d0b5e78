-- Applications owing more than 80% of their total external credit.
SELECT user_id, total_bureau_credits, total_bureau_debt, total_bureau_credit_amount, bureau_debt_ratio
FROM application_features
WHERE bureau_debt_ratio > 0.8
