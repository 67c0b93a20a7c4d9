-- policy mismatch visits
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
SELECT c.cid, c.visit_date, c.pid, c.insid, i.pid AS policy_pid
FROM consultation_info c
JOIN insurance_info i ON c.insid = i.insid
WHERE c.pid IS NOT NULL AND i.pid IS NOT NULL AND c.pid <> i.pid
