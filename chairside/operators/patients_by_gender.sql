-- patients by gender
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
SELECT min(gender) AS gender, count(*) AS patient_count
FROM patient_info
GROUP BY lower(rtrim(gender))
