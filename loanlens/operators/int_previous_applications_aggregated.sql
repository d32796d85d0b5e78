-- Earlier applications per applicant.
SELECT
    user_id,
    CAST(count(*) AS BIGINT) AS total_previous_applications,
    CAST(count(DISTINCT prev_application_id) AS BIGINT) AS unique_applications,
    CAST(count(*) FILTER (WHERE contract_status = 'Approved') AS BIGINT) AS approved_count,
    CAST(count(*) FILTER (WHERE contract_status = 'Refused') AS BIGINT) AS refused_count,
    CAST(count(*) FILTER (WHERE contract_status = 'Canceled') AS BIGINT) AS canceled_count,
    CAST(count(*) FILTER (WHERE contract_status = 'Unused') AS BIGINT) AS unused_count,
    count(*) FILTER (WHERE contract_status = 'Approved') / count(*) AS approval_rate,
    avg(requested_amount) AS avg_requested_amount,
    max(requested_amount) AS max_requested_amount,
    sum(approved_credit) AS total_approved_credit,
    avg(approved_credit) AS avg_approved_credit,
    avg(interest_rate_primary) AS avg_interest_rate_primary,
    avg(interest_rate_privileged) AS avg_interest_rate_privileged,
    avg(down_payment) AS avg_down_payment,
    avg(down_payment_rate) AS avg_down_payment_rate,
    avg(term_months) AS avg_term_months,
    max(term_months) AS max_term_months,
    min(term_months) AS min_term_months,
    avg(annuity) AS avg_annuity,
    sum(annuity) AS total_annuity,
    CAST(count(*) FILTER (WHERE client_type = 'Repeater') AS BIGINT) AS repeater_count,
    CAST(count(*) FILTER (WHERE client_type = 'New') AS BIGINT) AS new_client_count,
    CAST(count(*) FILTER (WHERE client_type = 'Refreshed') AS BIGINT) AS refreshed_count,
    CAST(count(DISTINCT contract_type) AS BIGINT) AS num_contract_types,
    CAST(count(DISTINCT portfolio) AS BIGINT) AS num_portfolios,
    CAST(sum(insurance_requested) AS BIGINT) AS insurance_requests,
    avg(days_since_decision) AS avg_days_since_decision,
    min(days_since_decision) AS earliest_decision_days,
    max(days_since_decision) AS latest_decision_days,
    current_timestamp AS int_previous_applications_aggregated_at
FROM stg_previous_applications
GROUP BY user_id
