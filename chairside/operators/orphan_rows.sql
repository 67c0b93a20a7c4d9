-- orphan rows
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
SELECT DISTINCT table_name, key_value, column_name, missing_value FROM (
    SELECT 'insurance_info' AS table_name, CAST(x.insid AS VARCHAR) AS key_value, 'pid' AS column_name, CAST(x.pid AS VARCHAR) AS missing_value FROM insurance_info x WHERE x.pid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient_info y WHERE y.pid = x.pid)
    UNION ALL
    SELECT 'consultation_info' AS table_name, CAST(x.cid AS VARCHAR) AS key_value, 'pid' AS column_name, CAST(x.pid AS VARCHAR) AS missing_value FROM consultation_info x WHERE x.pid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patient_info y WHERE y.pid = x.pid)
    UNION ALL
    SELECT 'consultation_info' AS table_name, CAST(x.cid AS VARCHAR) AS key_value, 'insid' AS column_name, CAST(x.insid AS VARCHAR) AS missing_value FROM consultation_info x WHERE x.insid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM insurance_info y WHERE y.insid = x.insid)
    UNION ALL
    SELECT 'doctor_info' AS table_name, CAST(x.docid AS VARCHAR) AS key_value, 'deptid' AS column_name, CAST(x.deptid AS VARCHAR) AS missing_value FROM doctor_info x WHERE x.deptid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dept_info y WHERE y.deptid = x.deptid)
    UNION ALL
    SELECT 'diagnosis_info' AS table_name, CAST(x.did AS VARCHAR) AS key_value, 'cid' AS column_name, CAST(x.cid AS VARCHAR) AS missing_value FROM diagnosis_info x WHERE x.cid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM consultation_info y WHERE y.cid = x.cid)
    UNION ALL
    SELECT 'diagnosis_info' AS table_name, CAST(x.did AS VARCHAR) AS key_value, 'docid' AS column_name, CAST(x.docid AS VARCHAR) AS missing_value FROM diagnosis_info x WHERE x.docid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctor_info y WHERE y.docid = x.docid)
    UNION ALL
    SELECT 'treatment_info' AS table_name, CAST(x.tid AS VARCHAR) AS key_value, 'did' AS column_name, CAST(x.did AS VARCHAR) AS missing_value FROM treatment_info x WHERE x.did IS NOT NULL AND NOT EXISTS (SELECT 1 FROM diagnosis_info y WHERE y.did = x.did)
    UNION ALL
    SELECT 'treatment_info' AS table_name, CAST(x.tid AS VARCHAR) AS key_value, 'tcid' AS column_name, CAST(x.tcid AS VARCHAR) AS missing_value FROM treatment_info x WHERE x.tcid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM treatment_costs y WHERE y.tcid = x.tcid)
    UNION ALL
    SELECT 'billing_info' AS table_name, CAST(x.bid AS VARCHAR) AS key_value, 'tid' AS column_name, CAST(x.tid AS VARCHAR) AS missing_value FROM billing_info x WHERE x.tid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM treatment_info y WHERE y.tid = x.tid)
)
