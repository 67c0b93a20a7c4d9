-- clean clinic data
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
SELECT DISTINCT table_name, key_value, column_name, new_value FROM (
    SELECT 'patient_info' AS table_name, pid AS key_value, CAST(NULL AS VARCHAR) AS column_name,
           CAST(NULL AS VARCHAR) AS new_value FROM r_patient
    UNION ALL SELECT 'insurance_info', insid, NULL, NULL FROM r_insurance
    UNION ALL SELECT 'consultation_info', cid, NULL, NULL FROM r_visit
    UNION ALL SELECT 'diagnosis_info', did, NULL, NULL FROM r_diagnosis
    UNION ALL SELECT 'treatment_info', tid, NULL, NULL FROM r_treatment
    UNION ALL SELECT 'billing_info', bid, NULL, NULL FROM r_bill
    UNION ALL
    SELECT 'patient_info', pid, 'address', CASE WHEN lower(trim(address)) IN ('', 'na', 'n/a', 'unknown') THEN nullif(trim(address), '') ELSE address END FROM patient_info
    WHERE pid NOT IN (SELECT pid FROM r_patient) AND address IS DISTINCT FROM CASE WHEN lower(trim(address)) IN ('', 'na', 'n/a', 'unknown') THEN nullif(trim(address), '') ELSE address END
    UNION ALL
    SELECT 'diagnosis_info', did, 'investigation', CASE WHEN lower(trim(investigation)) IN ('', 'na', 'n/a', 'unknown') THEN nullif(trim(investigation), '') ELSE investigation END FROM diagnosis_info
    WHERE did NOT IN (SELECT did FROM r_diagnosis) AND investigation IS DISTINCT FROM CASE WHEN lower(trim(investigation)) IN ('', 'na', 'n/a', 'unknown') THEN nullif(trim(investigation), '') ELSE investigation END
    UNION ALL
    SELECT 'treatment_info', tid, 'prescription', CASE WHEN lower(trim(prescription)) IN ('', 'na', 'n/a', 'unknown') THEN nullif(trim(prescription), '') ELSE prescription END FROM treatment_info
    WHERE tid NOT IN (SELECT tid FROM r_treatment) AND prescription IS DISTINCT FROM CASE WHEN lower(trim(prescription)) IN ('', 'na', 'n/a', 'unknown') THEN nullif(trim(prescription), '') ELSE prescription END
    UNION ALL
    SELECT 'consultation_info', cid, 'chief_complaint', 'Receding Gums' FROM consultation_info
    WHERE cid NOT IN (SELECT cid FROM r_visit)
      AND lower(trim(chief_complaint)) IN ('receeding gums', 'receding gums')
      AND chief_complaint IS DISTINCT FROM 'Receding Gums'
)
