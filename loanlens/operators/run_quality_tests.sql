-- Failure count and status of each of the fourteen data-quality checks.
WITH checks(check_name) AS (
    VALUES ('unique_application_id'), ('not_null_application_id'), ('not_null_target'),
           ('accepted_values_target'), ('not_null_bureau_applicant'), ('unique_bureau_id'),
           ('not_null_bureau_id'), ('unique_previous_id'), ('not_null_previous_id'),
           ('not_null_previous_applicant'), ('bureau_user_exists'), ('positive_amounts'),
           ('unique_applications'), ('valid_age')
), counts AS (
    SELECT check_name, count(*) AS failures FROM quality_failure_rows GROUP BY check_name
)
SELECT c.check_name, CAST(coalesce(n.failures, 0) AS BIGINT) AS failures,
       CASE WHEN coalesce(n.failures, 0) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks c LEFT JOIN counts n ON c.check_name = n.check_name
