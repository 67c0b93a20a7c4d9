-- bill range by payment model
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
SELECT min(payment_model) AS payment_model, max(gross_amount) AS max_bill, min(gross_amount) AS min_bill
FROM billing_info
GROUP BY lower(rtrim(payment_model))
