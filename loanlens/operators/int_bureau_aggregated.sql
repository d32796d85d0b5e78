-- External credit history per applicant.
SELECT
    user_id,
    CAST(count(*) AS BIGINT) AS total_bureau_credits,
    CAST(count(DISTINCT credit_type) AS BIGINT) AS num_credit_types,
    CAST(count(DISTINCT bureau_credit_id) AS BIGINT) AS unique_bureau_credits,
    CAST(count(*) FILTER (WHERE credit_status = 'Active') AS BIGINT) AS active_credits,
    CAST(count(*) FILTER (WHERE credit_status = 'Closed') AS BIGINT) AS closed_credits,
    sum(total_credit_amount) AS total_bureau_credit_amount,
    avg(total_credit_amount) AS avg_bureau_credit_amount,
    max(total_credit_amount) AS max_bureau_credit_amount,
    min(total_credit_amount) AS min_bureau_credit_amount,
    sum(current_debt) AS total_bureau_debt,
    avg(current_debt) AS avg_bureau_debt,
    avg(annuity) AS avg_annuity,
    sum(annuity) AS total_annuity,
    sum(overdue_amount) AS total_overdue_amount,
    max(max_overdue_amount) AS max_overdue_ever,
    avg(days_overdue) AS avg_days_overdue,
    CAST(sum(num_times_prolonged) AS BIGINT) AS total_prolongations,
    avg(days_since_credit) AS avg_days_since_credit,
    min(days_since_credit) AS newest_credit_account_days,
    max(days_since_credit) AS oldest_credit_account_days,
    CASE WHEN sum(total_credit_amount) > 0 THEN sum(current_debt) / sum(total_credit_amount) END AS overall_debt_ratio,
    current_timestamp AS int_bureau_aggregated_at
FROM int_bureau_metrics
GROUP BY user_id
