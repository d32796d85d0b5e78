-- Card behaviour per applicant over all cards and months.
SELECT
    user_id,
    CAST(count(*) AS BIGINT) AS total_cc_records,
    CAST(count(DISTINCT prev_application_id) AS BIGINT) AS num_credit_cards,
    avg(balance) AS avg_balance,
    max(balance) AS max_balance,
    min(balance) AS min_balance,
    stddev_samp(balance) AS balance_stddev,
    avg(credit_limit) AS avg_credit_limit,
    max(credit_limit) AS max_credit_limit,
    avg(utilization_ratio) AS avg_utilization,
    max(utilization_ratio) AS max_utilization,
    CAST(count(*) FILTER (WHERE utilization_ratio > 0.9) AS BIGINT) AS high_utilization_count,
    CAST(count(*) FILTER (WHERE utilization_ratio < 0.3) AS BIGINT) AS low_utilization_count,
    sum(atm_drawings) AS total_atm_drawings,
    sum(total_drawings) AS total_drawings,
    avg(total_drawings) AS avg_drawings,
    CAST(sum(total_drawing_count) AS BIGINT) AS total_drawing_transactions,
    avg(current_payment) AS avg_payment,
    max(current_payment) AS max_payment,
    sum(total_payment) AS total_payments,
    avg(total_payment) AS avg_total_payment,
    avg(payment_to_min_ratio) AS avg_payment_to_min_ratio,
    CAST(count(*) FILTER (WHERE days_past_due > 0) AS BIGINT) AS overdue_periods,
    avg(days_past_due) AS avg_days_past_due,
    max(days_past_due) AS max_days_past_due,
    count(*) FILTER (WHERE days_past_due > 0) / count(*) AS overdue_rate,
    avg(total_receivable) AS avg_receivable,
    sum(total_receivable) AS total_receivable,
    current_timestamp AS int_credit_card_aggregated_at
FROM int_credit_card_metrics
GROUP BY user_id
