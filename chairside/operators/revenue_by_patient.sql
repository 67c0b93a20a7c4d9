-- revenue by patient
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH t AS (SELECT DISTINCT * FROM treatment_info),
r AS (
    SELECT p.pid, p.first_name || ' ' || p.last_name AS patient_name, b.gross_amount, b.insurance_amount, b.patient_amount
    FROM billing_info b
    JOIN t ON b.tid = t.tid
    JOIN diagnosis_info d ON t.did = d.did
    JOIN consultation_info c ON d.cid = c.cid
    JOIN patient_info p ON c.pid = p.pid
)
SELECT pid, patient_name, count(*) AS total_treatments,
       CAST(sum(gross_amount) AS DECIMAL(20, 2)) AS total_billed,
       CAST(sum(insurance_amount) AS DECIMAL(20, 2)) AS insurance_revenue,
       CAST(sum(patient_amount) AS DECIMAL(20, 2)) AS patient_expense
FROM r
GROUP BY pid, patient_name
ORDER BY total_billed DESC, pid
