-- dedupe loss preview
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH dups AS (
    SELECT p.pid, k.kept_pid, p.contact_no
    FROM patient_info p
    JOIN (SELECT contact_no, min(pid) AS kept_pid FROM patient_info WHERE contact_no IS NOT NULL GROUP BY contact_no) k
      ON p.contact_no = k.contact_no
    WHERE p.pid <> k.kept_pid
),
r_patient AS (SELECT DISTINCT pid FROM dups),
r_insurance AS (SELECT DISTINCT insid FROM insurance_info WHERE pid IN (SELECT pid FROM r_patient)),
r_visit AS (
    SELECT DISTINCT cid FROM consultation_info
    WHERE pid IN (SELECT pid FROM r_patient) OR insid IN (SELECT insid FROM r_insurance)
),
r_diagnosis AS (SELECT DISTINCT did FROM diagnosis_info WHERE cid IN (SELECT cid FROM r_visit)),
r_treatment AS (SELECT DISTINCT tid FROM treatment_info WHERE did IN (SELECT did FROM r_diagnosis)),
r_bill AS (SELECT DISTINCT bid FROM billing_info WHERE tid IN (SELECT tid FROM r_treatment))
SELECT 'patient_info' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE pid NOT IN (SELECT pid FROM r_patient)) AS rows_after FROM patient_info
UNION ALL
SELECT 'dept_info' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM dept_info
UNION ALL
SELECT 'treatment_costs' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM treatment_costs
UNION ALL
SELECT 'insurance_info' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE insid NOT IN (SELECT insid FROM r_insurance)) AS rows_after FROM insurance_info
UNION ALL
SELECT 'consultation_info' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE cid NOT IN (SELECT cid FROM r_visit)) AS rows_after FROM consultation_info
UNION ALL
SELECT 'doctor_info' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM doctor_info
UNION ALL
SELECT 'diagnosis_info' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE did NOT IN (SELECT did FROM r_diagnosis)) AS rows_after FROM diagnosis_info
UNION ALL
SELECT 'treatment_info' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE tid NOT IN (SELECT tid FROM r_treatment)) AS rows_after FROM treatment_info
UNION ALL
SELECT 'billing_info' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE bid NOT IN (SELECT bid FROM r_bill)) AS rows_after FROM billing_info
