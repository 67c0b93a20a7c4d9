-- treatment rate by diagnosis
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH t AS (SELECT DISTINCT * FROM treatment_info),
pairs AS (
    SELECT d.diagnosis, t.tid
    FROM diagnosis_info d
    LEFT JOIN t ON t.did = d.did
),
g AS (
    SELECT min(diagnosis) AS diagnosis, count(*) AS total_cases, count(tid) AS treated_cases
    FROM pairs
    GROUP BY lower(rtrim(diagnosis))
)
SELECT diagnosis, total_cases, treated_cases, CAST(CAST((2 * treated_cases * 10000 + total_cases) // (2 * total_cases) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) AS treatment_rate_pct
FROM g
ORDER BY treatment_rate_pct DESC, diagnosis NULLS FIRST
