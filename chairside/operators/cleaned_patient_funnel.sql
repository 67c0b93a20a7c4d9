-- cleaned patient funnel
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
r_bill AS (SELECT DISTINCT bid FROM billing_info WHERE tid IN (SELECT tid FROM r_treatment)),
patient_info_c AS (
    SELECT * REPLACE (CASE WHEN lower(trim(address)) IN ('', 'na', 'n/a', 'unknown') THEN nullif(trim(address), '')
                           ELSE address END AS address)
    FROM patient_info WHERE pid NOT IN (SELECT pid FROM r_patient)
),
consultation_info_c AS (
    SELECT * REPLACE (CASE WHEN lower(trim(chief_complaint)) IN ('receeding gums', 'receding gums') THEN 'Receding Gums'
                           ELSE chief_complaint END AS chief_complaint)
    FROM consultation_info WHERE cid NOT IN (SELECT cid FROM r_visit)
),
diagnosis_info_c AS (SELECT * FROM diagnosis_info WHERE did NOT IN (SELECT did FROM r_diagnosis)),
treatment_info_c AS (SELECT * FROM treatment_info WHERE tid NOT IN (SELECT tid FROM r_treatment)),
billing_info_c AS (SELECT * FROM billing_info WHERE bid NOT IN (SELECT bid FROM r_bill)),
visited AS (SELECT DISTINCT pid FROM consultation_info_c WHERE pid IS NOT NULL),
diagnosed AS (
    SELECT DISTINCT c.pid FROM consultation_info_c c JOIN diagnosis_info_c d ON d.cid = c.cid WHERE c.pid IS NOT NULL
),
treated AS (
    SELECT DISTINCT c.pid
    FROM consultation_info_c c JOIN diagnosis_info_c d ON d.cid = c.cid JOIN treatment_info_c t ON t.did = d.did
    WHERE c.pid IS NOT NULL
)
SELECT count(*) AS total_patients,
       count(*) FILTER (WHERE p.pid IN (SELECT pid FROM visited)) AS patients_with_visits,
       count(*) FILTER (WHERE p.pid IN (SELECT pid FROM diagnosed)) AS patients_with_diagnosis,
       count(*) FILTER (WHERE p.pid IN (SELECT pid FROM treated)) AS patients_with_treatment
FROM patient_info_c p
