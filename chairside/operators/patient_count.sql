-- patient count
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
SELECT count(*) AS total_patients
FROM patient_info
