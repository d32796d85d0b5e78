-- Application ids staged more than once, a repeated NULL id included.
SELECT user_id, CAST(count(*) AS BIGINT) AS record_count
FROM stg_applications
GROUP BY user_id
HAVING count(*) > 1
