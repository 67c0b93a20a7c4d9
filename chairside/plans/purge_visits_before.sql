-- purge visits before
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH r_visit AS (SELECT DISTINCT cid FROM consultation_info WHERE visit_date < DATE '2020-01-01'),
r_diagnosis AS (SELECT DISTINCT did FROM diagnosis_info WHERE cid IN (SELECT cid FROM r_visit)),
r_treatment AS (SELECT DISTINCT tid FROM treatment_info WHERE did IN (SELECT did FROM r_diagnosis)),
r_bill AS (SELECT DISTINCT bid FROM billing_info WHERE tid IN (SELECT tid FROM r_treatment))
SELECT 'consultation_info' AS table_name, cid AS key_value FROM r_visit
UNION ALL SELECT 'diagnosis_info', did FROM r_diagnosis
UNION ALL SELECT 'treatment_info', tid FROM r_treatment
UNION ALL SELECT 'billing_info', bid FROM r_bill
