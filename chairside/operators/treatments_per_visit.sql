-- treatments per visit
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH t AS (SELECT DISTINCT * FROM treatment_info),
per_visit AS (
    SELECT c.cid, count(*) AS n
    FROM t
    JOIN diagnosis_info d ON t.did = d.did
    JOIN consultation_info c ON d.cid = c.cid
    GROUP BY c.cid
)
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(CAST((2 * sum(n) * 100 + count(*)) // (2 * count(*)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(14, 2))
       END AS avg_treatments
FROM per_visit
