-- Applicants younger than 18 or older than 100 years.
SELECT user_id, age_years FROM stg_applications WHERE age_years < 18 OR age_years > 100
