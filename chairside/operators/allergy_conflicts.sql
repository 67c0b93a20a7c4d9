-- allergy conflicts
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH recorded AS (
    SELECT pid, min(visit_date) AS recorded_on
    FROM consultation_info c
    WHERE pid IS NOT NULL AND (
        (medical_history ILIKE '%allerg%' AND medical_history ILIKE '%penicillin%')
        OR EXISTS (SELECT 1 FROM diagnosis_info d WHERE d.cid = c.cid AND d.notes ILIKE '%allerg%' AND d.notes ILIKE '%penicillin%'))
    GROUP BY pid
)
SELECT DISTINCT t.tid, c.pid, t.treatment_date, t.prescription, r.recorded_on, r.recorded_on <= t.treatment_date AS known_before
FROM treatment_info t
JOIN diagnosis_info d ON t.did = d.did
JOIN consultation_info c ON d.cid = c.cid
JOIN recorded r ON c.pid = r.pid
WHERE t.prescription ILIKE '%penicillin%' OR t.prescription ILIKE '%amoxicillin%'
