-- treatment rate by doctor
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH t AS (SELECT DISTINCT * FROM treatment_info),
pairs AS (
    SELECT doc.name AS doctor_name, d.diagnosis, t.tid
    FROM diagnosis_info d
    JOIN doctor_info doc ON d.docid = doc.docid
    LEFT JOIN t ON t.did = d.did
),
g AS (
    SELECT min(doctor_name) AS doctor_name, min(diagnosis) AS diagnosis,
           count(*) AS total_cases, count(tid) AS treated_cases
    FROM pairs
    GROUP BY lower(rtrim(doctor_name)), lower(rtrim(diagnosis))
)
SELECT doctor_name, diagnosis, total_cases, treated_cases, CAST(CAST((2 * treated_cases * 10000 + total_cases) // (2 * total_cases) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) AS treatment_rate_pct
FROM g
