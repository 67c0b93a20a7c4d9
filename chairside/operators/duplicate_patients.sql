-- duplicate patients
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH dups AS (
    SELECT p.pid, k.kept_pid, p.contact_no
    FROM patient_info p
    JOIN (SELECT contact_no, min(pid) AS kept_pid FROM patient_info WHERE contact_no IS NOT NULL GROUP BY contact_no) k
      ON p.contact_no = k.contact_no
    WHERE p.pid <> k.kept_pid
)
SELECT * FROM dups
