-- patient funnel
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH visited AS (
    SELECT DISTINCT pid FROM consultation_info WHERE pid IS NOT NULL
),
diagnosed AS (
    SELECT DISTINCT c.pid
    FROM consultation_info c JOIN diagnosis_info d ON d.cid = c.cid
    WHERE c.pid IS NOT NULL
),
treated AS (
    SELECT DISTINCT c.pid
    FROM consultation_info c
    JOIN diagnosis_info d ON d.cid = c.cid
    JOIN treatment_info t ON t.did = d.did
    WHERE c.pid IS NOT NULL
)
SELECT count(*) AS total_patients,
       count(*) FILTER (WHERE p.pid IN (SELECT pid FROM visited)) AS patients_with_visits,
       count(*) FILTER (WHERE p.pid IN (SELECT pid FROM diagnosed)) AS patients_with_diagnosis,
       count(*) FILTER (WHERE p.pid IN (SELECT pid FROM treated)) AS patients_with_treatment
FROM patient_info p
