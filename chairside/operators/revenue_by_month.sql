-- revenue by month
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
SELECT strftime(billing_date, '%Y-%m') AS month, count(*) AS bills,
       CAST(sum(gross_amount) AS DECIMAL(20, 2)) AS gross_revenue,
       CAST(sum(insurance_amount) AS DECIMAL(20, 2)) AS insurance_revenue,
       CAST(sum(patient_amount) AS DECIMAL(20, 2)) AS patient_revenue
FROM billing_info
GROUP BY 1
ORDER BY 1 NULLS FIRST
