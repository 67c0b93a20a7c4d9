-- department delete check
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH r_dept AS (SELECT min(deptid) AS deptid FROM dept_info),
r_doctor AS (SELECT DISTINCT docid FROM doctor_info WHERE deptid IN (SELECT deptid FROM r_dept)),
r_diagnosis AS (SELECT DISTINCT did FROM diagnosis_info WHERE docid IN (SELECT docid FROM r_doctor)),
r_treatment AS (SELECT DISTINCT tid FROM treatment_info WHERE did IN (SELECT did FROM r_diagnosis)),
r_bill AS (SELECT DISTINCT bid FROM billing_info WHERE tid IN (SELECT tid FROM r_treatment))
SELECT 'patient_info' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM patient_info
UNION ALL
SELECT 'dept_info' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE deptid NOT IN (SELECT deptid FROM r_dept)) AS rows_after FROM dept_info
UNION ALL
SELECT 'treatment_costs' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM treatment_costs
UNION ALL
SELECT 'insurance_info' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM insurance_info
UNION ALL
SELECT 'consultation_info' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM consultation_info
UNION ALL
SELECT 'doctor_info' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE docid NOT IN (SELECT docid FROM r_doctor)) AS rows_after FROM doctor_info
UNION ALL
SELECT 'diagnosis_info' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE did NOT IN (SELECT did FROM r_diagnosis)) AS rows_after FROM diagnosis_info
UNION ALL
SELECT 'treatment_info' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE tid NOT IN (SELECT tid FROM r_treatment)) AS rows_after FROM treatment_info
UNION ALL
SELECT 'billing_info' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE bid NOT IN (SELECT bid FROM r_bill)) AS rows_after FROM billing_info
