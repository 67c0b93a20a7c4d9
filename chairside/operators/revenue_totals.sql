-- revenue totals
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
SELECT CAST(sum(gross_amount) AS DECIMAL(20, 2)) AS total_gross_revenue,
       CAST(sum(insurance_amount) AS DECIMAL(20, 2)) AS insurance_revenue,
       CAST(sum(patient_amount) AS DECIMAL(20, 2)) AS patient_revenue
FROM billing_info
