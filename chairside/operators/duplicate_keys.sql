-- duplicate keys
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
SELECT 'patient_info' AS table_name, 'pid' AS column_name, CAST(pid AS VARCHAR) AS key_value, count(*) AS n_rows
FROM patient_info
WHERE pid IS NOT NULL
GROUP BY pid
HAVING count(*) > 1
UNION ALL
SELECT 'dept_info' AS table_name, 'deptid' AS column_name, CAST(deptid AS VARCHAR) AS key_value, count(*) AS n_rows
FROM dept_info
WHERE deptid IS NOT NULL
GROUP BY deptid
HAVING count(*) > 1
UNION ALL
SELECT 'treatment_costs' AS table_name, 'tcid' AS column_name, CAST(tcid AS VARCHAR) AS key_value, count(*) AS n_rows
FROM treatment_costs
WHERE tcid IS NOT NULL
GROUP BY tcid
HAVING count(*) > 1
UNION ALL
SELECT 'insurance_info' AS table_name, 'insid' AS column_name, CAST(insid AS VARCHAR) AS key_value, count(*) AS n_rows
FROM insurance_info
WHERE insid IS NOT NULL
GROUP BY insid
HAVING count(*) > 1
UNION ALL
SELECT 'insurance_info' AS table_name, 'pid' AS column_name, CAST(pid AS VARCHAR) AS key_value, count(*) AS n_rows
FROM insurance_info
WHERE pid IS NOT NULL
GROUP BY pid
HAVING count(*) > 1
UNION ALL
SELECT 'consultation_info' AS table_name, 'cid' AS column_name, CAST(cid AS VARCHAR) AS key_value, count(*) AS n_rows
FROM consultation_info
WHERE cid IS NOT NULL
GROUP BY cid
HAVING count(*) > 1
UNION ALL
SELECT 'doctor_info' AS table_name, 'docid' AS column_name, CAST(docid AS VARCHAR) AS key_value, count(*) AS n_rows
FROM doctor_info
WHERE docid IS NOT NULL
GROUP BY docid
HAVING count(*) > 1
UNION ALL
SELECT 'diagnosis_info' AS table_name, 'did' AS column_name, CAST(did AS VARCHAR) AS key_value, count(*) AS n_rows
FROM diagnosis_info
WHERE did IS NOT NULL
GROUP BY did
HAVING count(*) > 1
UNION ALL
SELECT 'treatment_info' AS table_name, 'tid' AS column_name, CAST(tid AS VARCHAR) AS key_value, count(*) AS n_rows
FROM treatment_info
WHERE tid IS NOT NULL
GROUP BY tid
HAVING count(*) > 1
UNION ALL
SELECT 'billing_info' AS table_name, 'bid' AS column_name, CAST(bid AS VARCHAR) AS key_value, count(*) AS n_rows
FROM billing_info
WHERE bid IS NOT NULL
GROUP BY bid
HAVING count(*) > 1
UNION ALL
SELECT 'billing_info' AS table_name, 'tid' AS column_name, CAST(tid AS VARCHAR) AS key_value, count(*) AS n_rows
FROM billing_info
WHERE tid IS NOT NULL
GROUP BY tid
HAVING count(*) > 1
