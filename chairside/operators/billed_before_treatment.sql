-- billed before treatment
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH t AS (SELECT DISTINCT * FROM treatment_info)
SELECT b.bid, b.tid, tc.treatment, b.billing_date, t.treatment_date, p.pid, p.first_name || ' ' || p.last_name AS patient_name
FROM billing_info b
JOIN t ON b.tid = t.tid
JOIN diagnosis_info d ON t.did = d.did
JOIN consultation_info c ON d.cid = c.cid
JOIN patient_info p ON c.pid = p.pid
JOIN treatment_costs tc ON t.tcid = tc.tcid
WHERE b.billing_date < t.treatment_date
