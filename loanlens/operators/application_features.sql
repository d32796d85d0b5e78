-- Feature mart: applications left-joined to their three history rollups.
WITH joined AS (
    SELECT
        a.user_id, a.target, a.age_years, a.gender, a.owns_car, a.owns_realty, a.num_children,
        a.num_family_members, a.income_type, a.education_type, a.family_status, a.housing_type,
        a.occupation_type, a.organization_type, a.annual_income, a.credit_amount, a.loan_annuity,
        a.goods_price, a.contract_type, a.annuity_to_credit_ratio, a.credit_to_income_ratio,
        a.annuity_to_income_ratio, a.region_rating, a.region_live_mismatch, a.region_work_mismatch,
        a.city_live_mismatch, a.city_work_mismatch, a.years_employed, a.ext_source_1,
        a.ext_source_2, a.ext_source_3, a.ext_source_avg,
        coalesce(b.total_bureau_credits, 0) AS total_bureau_credits,
        coalesce(b.active_credits, 0) AS active_bureau_credits,
        coalesce(b.closed_credits, 0) AS closed_bureau_credits,
        coalesce(b.total_bureau_credit_amount, 0) AS total_bureau_credit_amount,
        coalesce(b.total_bureau_debt, 0) AS total_bureau_debt,
        coalesce(b.overall_debt_ratio, 0) AS bureau_debt_ratio,
        coalesce(b.total_overdue_amount, 0) AS total_bureau_overdue,
        coalesce(b.max_overdue_ever, 0) AS max_bureau_overdue_ever,
        coalesce(b.total_prolongations, 0) AS bureau_prolongations,
        coalesce(p.total_previous_applications, 0) AS total_prev_applications,
        coalesce(p.approved_count, 0) AS prev_approved_count,
        coalesce(p.refused_count, 0) AS prev_refused_count,
        coalesce(p.approval_rate, 0) AS prev_approval_rate,
        coalesce(p.total_approved_credit, 0) AS total_prev_approved_credit,
        coalesce(p.avg_interest_rate_primary, 0) AS avg_prev_interest_rate,
        coalesce(p.avg_down_payment_rate, 0) AS avg_prev_down_payment_rate,
        coalesce(p.avg_term_months, 0) AS avg_prev_term_months,
        coalesce(p.insurance_requests, 0) AS prev_insurance_requests,
        coalesce(c.total_cc_records, 0) AS total_cc_records,
        coalesce(c.avg_balance, 0) AS avg_cc_balance,
        coalesce(c.avg_credit_limit, 0) AS avg_cc_limit,
        coalesce(c.avg_utilization, 0) AS avg_cc_utilization,
        coalesce(c.total_drawings, 0) AS total_cc_drawings,
        coalesce(c.avg_payment, 0) AS avg_cc_payment,
        coalesce(c.overdue_rate, 0) AS cc_overdue_rate,
        coalesce(c.max_days_past_due, 0) AS cc_max_dpd,
        current_timestamp AS fct_created_at
    FROM int_application_metrics a
    LEFT JOIN int_bureau_aggregated b ON a.user_id = b.user_id
    LEFT JOIN int_previous_applications_aggregated p ON a.user_id = p.user_id
    LEFT JOIN int_credit_card_aggregated c ON a.user_id = c.user_id
)
SELECT
    *,
    CASE WHEN annual_income > 0 AND credit_amount > 0 THEN loan_annuity * 12 / annual_income END AS income_burden_ratio,
    CASE WHEN total_bureau_credits > 0 THEN active_bureau_credits * 1.0 / total_bureau_credits ELSE 0 END AS active_credit_ratio,
    coalesce(cc_overdue_rate, 0) AS credit_card_risk_indicator,
    CASE
        WHEN ext_source_avg < 0.2 THEN 'very_low'
        WHEN ext_source_avg < 0.4 THEN 'low'
        WHEN ext_source_avg < 0.6 THEN 'medium'
        WHEN ext_source_avg < 0.8 THEN 'high'
        ELSE 'very_high'
    END AS external_score_band
FROM joined
