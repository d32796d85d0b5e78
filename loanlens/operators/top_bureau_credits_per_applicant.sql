-- The three largest external credits of each applicant, ties included.
SELECT * FROM (
    SELECT user_id, bureau_credit_id, total_credit_amount,
           CAST(rank() OVER (PARTITION BY user_id ORDER BY total_credit_amount DESC NULLS FIRST) AS INTEGER) AS credit_rank
    FROM stg_bureau
) ranked
WHERE credit_rank <= 3
