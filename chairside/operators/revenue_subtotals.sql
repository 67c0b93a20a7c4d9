-- revenue subtotals
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH t AS (SELECT DISTINCT tid, did FROM treatment_info),
b AS (
    SELECT strftime(billing_date, '%m-%Y') AS month, dp.name AS department,
           lower(regexp_replace(payment_model, '^\s+|\s+$', '', 'g')) AS payment_model, gross_amount, insurance_amount, patient_amount
    FROM billing_info
    LEFT JOIN t USING (tid)
    LEFT JOIN diagnosis_info d ON t.did = d.did
    LEFT JOIN doctor_info doc ON d.docid = doc.docid
    LEFT JOIN dept_info dp ON doc.deptid = dp.deptid
)
SELECT month, department, payment_model, grouping(month) = 1 AS all_months, grouping(department) = 1 AS all_departments,
       grouping(payment_model) = 1 AS all_models, count(*) AS bills, CAST(sum(gross_amount) AS DECIMAL(20, 2)) AS gross_revenue,
       CAST(sum(insurance_amount) AS DECIMAL(20, 2)) AS insurance_revenue, CAST(sum(patient_amount) AS DECIMAL(20, 2)) AS patient_revenue
FROM b
GROUP BY CUBE (month, department, payment_model)
