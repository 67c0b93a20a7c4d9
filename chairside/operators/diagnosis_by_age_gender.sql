-- diagnosis by age gender
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH r AS (
    SELECT p.gender, d.diagnosis, CASE WHEN p.dob IS NULL THEN NULL ELSE (20240601 - (year(p.dob) * 10000 + month(p.dob) * 100 + day(p.dob))) // 10000 END AS age
    FROM diagnosis_info d
    JOIN consultation_info c ON d.cid = c.cid
    JOIN patient_info p ON c.pid = p.pid
),
b AS (
    SELECT CASE WHEN age < 18 THEN '<18'
                WHEN age BETWEEN 18 AND 35 THEN '18-35'
                WHEN age BETWEEN 36 AND 55 THEN '36-55'
                ELSE '56+' END AS age_group,
           gender, diagnosis
    FROM r
)
SELECT age_group, min(gender) AS gender, min(diagnosis) AS diagnosis, count(*) AS cases
FROM b
GROUP BY age_group, lower(rtrim(gender)), lower(rtrim(diagnosis))
