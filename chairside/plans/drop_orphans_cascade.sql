-- drop orphans cascade
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH k_patient AS (SELECT * FROM patient_info),
k_dept AS (SELECT * FROM dept_info),
k_catalog AS (SELECT * FROM treatment_costs),
k_insurance AS (
    SELECT * FROM insurance_info WHERE pid IS NULL OR pid IN (SELECT pid FROM k_patient)
),
k_visit AS (
    SELECT * FROM consultation_info
    WHERE (pid IS NULL OR pid IN (SELECT pid FROM k_patient))
      AND (insid IS NULL OR insid IN (SELECT insid FROM k_insurance))
),
k_doctor AS (SELECT * FROM doctor_info WHERE deptid IS NULL OR deptid IN (SELECT deptid FROM k_dept)),
k_diagnosis AS (
    SELECT * FROM diagnosis_info
    WHERE (cid IS NULL OR cid IN (SELECT cid FROM k_visit))
      AND (docid IS NULL OR docid IN (SELECT docid FROM k_doctor))
),
k_treatment AS (
    SELECT * FROM treatment_info
    WHERE (did IS NULL OR did IN (SELECT did FROM k_diagnosis))
      AND (tcid IS NULL OR tcid IN (SELECT tcid FROM k_catalog))
),
k_bill AS (SELECT * FROM billing_info WHERE tid IS NULL OR tid IN (SELECT tid FROM k_treatment))
SELECT 'patient_info' AS table_name, (SELECT count(*) FROM patient_info) AS rows_before,
       (SELECT count(*) FROM k_patient) AS rows_after
UNION ALL SELECT 'dept_info', (SELECT count(*) FROM dept_info), (SELECT count(*) FROM k_dept)
UNION ALL SELECT 'treatment_costs', (SELECT count(*) FROM treatment_costs), (SELECT count(*) FROM k_catalog)
UNION ALL SELECT 'insurance_info', (SELECT count(*) FROM insurance_info), (SELECT count(*) FROM k_insurance)
UNION ALL SELECT 'consultation_info', (SELECT count(*) FROM consultation_info), (SELECT count(*) FROM k_visit)
UNION ALL SELECT 'doctor_info', (SELECT count(*) FROM doctor_info), (SELECT count(*) FROM k_doctor)
UNION ALL SELECT 'diagnosis_info', (SELECT count(*) FROM diagnosis_info), (SELECT count(*) FROM k_diagnosis)
UNION ALL SELECT 'treatment_info', (SELECT count(*) FROM treatment_info), (SELECT count(*) FROM k_treatment)
UNION ALL SELECT 'billing_info', (SELECT count(*) FROM billing_info), (SELECT count(*) FROM k_bill)
