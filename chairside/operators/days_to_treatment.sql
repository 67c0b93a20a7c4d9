-- days to treatment
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH t AS (SELECT DISTINCT * FROM treatment_info WHERE treatment_date IS NOT NULL),
r AS (
    SELECT tc.treatment, date_diff('day', c.visit_date, t.treatment_date) AS delay
    FROM t
    JOIN diagnosis_info d ON t.did = d.did
    JOIN consultation_info c ON d.cid = c.cid
    JOIN treatment_costs tc ON t.tcid = tc.tcid
),
g AS (
    SELECT min(treatment) AS treatment, count(*) AS total_cases, sum(delay) AS s, count(delay) AS n
    FROM r
    GROUP BY lower(rtrim(treatment))
)
SELECT treatment,
       CASE WHEN n = 0 THEN NULL
            ELSE CAST(CAST(sign(s) * ((2 * abs(s) * 10 + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.1 AS DECIMAL(12, 1))
       END AS avg_days_to_treatment,
       total_cases
FROM g
ORDER BY avg_days_to_treatment DESC NULLS LAST, treatment NULLS FIRST
