-- revenue mix
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH s AS (
    SELECT CAST(sum(gross_amount) * 100 AS HUGEINT) AS g,
           CAST(sum(insurance_amount) * 100 AS HUGEINT) AS i,
           CAST(sum(patient_amount) * 100 AS HUGEINT) AS p
    FROM billing_info
)
SELECT CASE WHEN g IS NULL OR g = 0 THEN NULL ELSE CAST(CAST(sign(i) * sign(g) * ((2 * abs(i) * 10000 + abs(g)) // (2 * abs(g))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) END AS insurance_revenue_pct,
       CASE WHEN g IS NULL OR g = 0 THEN NULL ELSE CAST(CAST(sign(p) * sign(g) * ((2 * abs(p) * 10000 + abs(g)) // (2 * abs(g))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) END AS patient_revenue_pct
FROM s
