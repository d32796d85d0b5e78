-- Staged external credits plus debt and overdue ratios and an overdue flag.
SELECT
    *,
    CASE WHEN total_credit_amount > 0 THEN current_debt / total_credit_amount END AS debt_to_credit_ratio,
    CASE WHEN total_credit_amount > 0 THEN overdue_amount / total_credit_amount END AS overdue_to_credit_ratio,
    CAST(CASE WHEN days_overdue > 0 THEN 1 ELSE 0 END AS BIGINT) AS is_currently_overdue,
    current_timestamp AS int_bureau_calculated_at
FROM stg_bureau
