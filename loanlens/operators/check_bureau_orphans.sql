-- External-credit rows whose applicant has no application (NULL keys included).
SELECT b.user_id, b.bureau_credit_id
FROM stg_bureau b
WHERE NOT EXISTS (SELECT 1 FROM stg_applications a WHERE a.user_id = b.user_id)
