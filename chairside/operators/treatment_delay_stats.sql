-- treatment delay stats
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH t AS (SELECT DISTINCT * FROM treatment_info WHERE treatment_date IS NOT NULL),
r AS (
    SELECT tc.tcid, tc.treatment, date_diff('day', c.visit_date, t.treatment_date) AS delay
    FROM t
    JOIN diagnosis_info d ON t.did = d.did
    JOIN consultation_info c ON d.cid = c.cid
    JOIN treatment_costs tc ON t.tcid = tc.tcid
),
g AS (
    SELECT tcid, treatment, count(*) AS total_cases, sum(delay) AS s, count(delay) AS n,
           max(delay) AS mx, min(delay) AS mn
    FROM r
    GROUP BY tcid, treatment
)
SELECT tcid, treatment, total_cases,
       CASE WHEN n = 0 THEN NULL
            ELSE CAST(CAST(sign(s) * ((2 * abs(s) * 100 + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(12, 2))
       END AS avg_delay_days,
       CAST(mx AS INTEGER) AS max_delay_days,
       CAST(mn AS INTEGER) AS min_delay_days
FROM g
ORDER BY avg_delay_days DESC NULLS LAST, tcid
