-- rekey patients
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH m AS (SELECT pid AS old_key, 'Q' || substr(pid, 2) AS new_key FROM patient_info)
SELECT DISTINCT * FROM (
    SELECT 'patient_info' AS table_name, new_key AS key_value, 'pid' AS column_name,
           old_key AS old_value, new_key AS new_value
    FROM m WHERE old_key <> new_key
    UNION ALL
    SELECT 'insurance_info', i.insid, 'pid', i.pid, m.new_key
    FROM insurance_info i JOIN m ON i.pid = m.old_key WHERE m.old_key <> m.new_key
    UNION ALL
    SELECT 'consultation_info', c.cid, 'pid', c.pid, m.new_key
    FROM consultation_info c JOIN m ON c.pid = m.old_key WHERE m.old_key <> m.new_key
)
