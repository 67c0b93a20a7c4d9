-- merge duplicate patients
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH m AS (
    SELECT pid, min(pid) OVER person AS new_pid, count(*) OVER person AS n
    FROM patient_info
    WHERE regexp_matches(contact_no, '\S') AND dob IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    WINDOW person AS (PARTITION BY contact_no, dob, lower(rtrim(first_name, ' ')), lower(rtrim(last_name, ' ')))
),
p AS (
    SELECT i.insid, i.pid, CASE WHEN row_number() OVER (PARTITION BY new_pid ORDER BY i.pid, i.insid) = 1 THEN new_pid END AS new_pid
    FROM insurance_info i JOIN m ON i.pid = m.pid
    WHERE n > 1
)
SELECT 'patient_info' AS table_name, pid AS key_value, pid AS old_pid, new_pid FROM m WHERE pid <> new_pid
UNION ALL
SELECT 'insurance_info', insid, pid, new_pid FROM p WHERE pid IS DISTINCT FROM new_pid
UNION ALL
SELECT 'consultation_info', cid, c.pid, new_pid FROM consultation_info c JOIN m ON c.pid = m.pid WHERE m.pid <> new_pid
