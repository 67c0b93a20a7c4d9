-- untreated diagnoses
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
SELECT p.pid, p.first_name || ' ' || p.last_name AS patient_name, d.diagnosis, d.notes AS diagnosis_notes,
       doc.name AS doctor_name, c.visit_date
FROM diagnosis_info d
JOIN consultation_info c ON d.cid = c.cid
JOIN patient_info p ON c.pid = p.pid
LEFT JOIN doctor_info doc ON d.docid = doc.docid
WHERE NOT EXISTS (SELECT 1 FROM treatment_info t WHERE t.did = d.did)
ORDER BY p.pid, d.diagnosis NULLS FIRST
