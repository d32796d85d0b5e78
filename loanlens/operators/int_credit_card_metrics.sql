-- Staged card months plus utilization, payment and drawing ratios.
SELECT
    *,
    CASE WHEN credit_limit > 0 THEN balance / credit_limit END AS utilization_ratio,
    CASE WHEN current_payment > 0 AND min_installment > 0 THEN current_payment / min_installment END AS payment_to_min_ratio,
    CASE WHEN total_drawings > 0 AND credit_limit > 0 THEN total_drawings / credit_limit END AS drawing_to_limit_ratio,
    current_timestamp AS int_credit_card_calculated_at
FROM stg_credit_card_balance
