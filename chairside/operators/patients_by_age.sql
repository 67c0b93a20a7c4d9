-- patients by age
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH a AS (
    SELECT CASE WHEN dob IS NULL THEN NULL ELSE (20240601 - (year(dob) * 10000 + month(dob) * 100 + day(dob))) // 10000 END AS age
    FROM patient_info
)
SELECT CASE WHEN age < 18 THEN '<18'
            WHEN age BETWEEN 18 AND 35 THEN '18–35'
            WHEN age BETWEEN 36 AND 55 THEN '36–55'
            ELSE '56+' END AS age_group,
       count(*) AS patients
FROM a
GROUP BY 1
ORDER BY 1
