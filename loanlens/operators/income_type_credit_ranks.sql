-- Credit-to-income rank within income type (NULL last) and share of the type's credit.
SELECT user_id, income_type, credit_to_income_ratio,
       CAST(rank() OVER (PARTITION BY income_type ORDER BY credit_to_income_ratio ASC NULLS LAST) AS INTEGER) AS ratio_rank,
       credit_amount / nullif(sum(credit_amount) OVER (PARTITION BY income_type), 0) AS credit_share
FROM int_application_metrics
