-- Earlier applications ranked by requested amount within applicant, largest (and NULL) first.
SELECT user_id, prev_application_id, requested_amount,
       CAST(rank() OVER (PARTITION BY user_id ORDER BY requested_amount DESC NULLS FIRST) AS INTEGER) AS amount_rank
FROM stg_previous_applications
