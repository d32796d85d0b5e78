-- Applications with a zero or negative income, credit or annuity.
SELECT user_id, annual_income, credit_amount, loan_annuity
FROM stg_applications
WHERE annual_income <= 0 OR credit_amount <= 0 OR loan_annuity <= 0
