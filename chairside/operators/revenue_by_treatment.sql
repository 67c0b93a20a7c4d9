-- revenue by treatment
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH t AS (SELECT DISTINCT * FROM treatment_info),
r AS (
    SELECT tc.treatment, b.gross_amount
    FROM billing_info b
    JOIN t ON b.tid = t.tid
    JOIN treatment_costs tc ON t.tcid = tc.tcid
),
g AS (
    SELECT min(treatment) AS treatment, count(*) AS n, sum(gross_amount) AS gross
    FROM r
    GROUP BY lower(rtrim(treatment))
)
SELECT treatment, n AS times_performed, CAST(gross AS DECIMAL(20, 2)) AS total_revenue,
       CAST(CAST(sign(gross) * ((2 * abs(CAST(gross * 100 AS HUGEINT)) + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(14, 2)) AS avg_revenue_per_treatment
FROM g
ORDER BY total_revenue DESC, treatment NULLS FIRST
