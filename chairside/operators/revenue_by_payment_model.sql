-- revenue by payment model
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH g AS (
    SELECT min(payment_model) AS payment_model, count(*) AS total_bills, sum(gross_amount) AS gross,
           sum(insurance_amount) AS ins, sum(patient_amount) AS pat
    FROM billing_info
    GROUP BY lower(rtrim(payment_model))
)
SELECT payment_model, total_bills,
       CAST(gross AS DECIMAL(20, 2)) AS gross_revenue,
       CAST(ins AS DECIMAL(20, 2)) AS insurance_revenue,
       CAST(pat AS DECIMAL(20, 2)) AS patient_revenue,
       CAST(CAST(sign(gross) * ((2 * abs(CAST(gross * 100 AS HUGEINT)) + total_bills) // (2 * total_bills)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(14, 2)) AS avg_bill_amount
FROM g
ORDER BY gross_revenue DESC, payment_model NULLS FIRST
