-- doctor revenue
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH t AS (SELECT DISTINCT * FROM treatment_info),
r AS (
    SELECT doc.name AS doctor_name, dp.name AS department, b.gross_amount
    FROM billing_info b
    JOIN t ON b.tid = t.tid
    JOIN diagnosis_info d ON t.did = d.did
    JOIN doctor_info doc ON d.docid = doc.docid
    JOIN dept_info dp ON doc.deptid = dp.deptid
)
SELECT min(doctor_name) AS doctor_name, min(department) AS department, count(*) AS bills,
       CAST(sum(gross_amount) AS DECIMAL(20, 2)) AS gross_revenue
FROM r
GROUP BY lower(rtrim(doctor_name)), lower(rtrim(department))
ORDER BY gross_revenue DESC, doctor_name NULLS FIRST, department NULLS FIRST
