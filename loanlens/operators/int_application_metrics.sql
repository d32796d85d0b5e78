-- Staged applications plus the combined external score and affordability ratios.
SELECT
    *,
    coalesce((ext_source_1 + ext_source_2 + ext_source_3) / 3, ext_source_1, ext_source_2, ext_source_3) AS ext_source_avg,
    CASE WHEN credit_amount > 0 THEN loan_annuity / credit_amount END AS annuity_to_credit_ratio,
    CASE WHEN annual_income > 0 THEN credit_amount / annual_income END AS credit_to_income_ratio,
    CASE WHEN goods_price > 0 THEN credit_amount / goods_price END AS credit_to_goods_ratio,
    CASE WHEN annual_income > 0 AND loan_annuity > 0 THEN loan_annuity * 12 / annual_income END AS annuity_to_income_ratio,
    current_timestamp AS int_app_calculated_at
FROM stg_applications
