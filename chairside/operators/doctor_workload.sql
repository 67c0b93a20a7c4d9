-- doctor workload
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH r AS (
    SELECT doc.name AS doctor_name, dp.name AS department, d.did
    FROM doctor_info doc
    JOIN dept_info dp ON doc.deptid = dp.deptid
    LEFT JOIN diagnosis_info d ON d.docid = doc.docid
)
SELECT min(department) AS department, min(doctor_name) AS doctor_name, count(did) AS total_cases
FROM r
GROUP BY lower(rtrim(doctor_name)), lower(rtrim(department))
HAVING count(did) > 1
ORDER BY total_cases DESC
