-- Approvals and refusals of earlier applications per 30-day period before the application.
SELECT CAST(floor(days_since_decision / 30) AS BIGINT) AS decision_period,
       CAST(count(*) AS BIGINT) AS applications,
       CAST(count(*) FILTER (WHERE contract_status = 'Approved') AS BIGINT) AS approved,
       CAST(count(*) FILTER (WHERE contract_status = 'Refused') AS BIGINT) AS refused,
       count(*) FILTER (WHERE contract_status = 'Approved') / count(*) AS approval_share
FROM stg_previous_applications
GROUP BY 1
