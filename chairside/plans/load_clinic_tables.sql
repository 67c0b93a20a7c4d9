-- load clinic tables
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
SELECT table_name, rows_read, rows_rejected, accepted - rows_written AS rows_repeated, rows_written
FROM (
    SELECT 'patient_info' AS table_name,
           (SELECT count(*) FROM patient_info) AS rows_read,
           (SELECT count(*) FROM patient_info WHERE pid IS NULL OR length(first_name) > 20 OR length(last_name) > 20 OR length(gender) > 1 OR length(address) > 20 OR length(contact_no) > 15 OR length(email) > 30) AS rows_rejected,
           (SELECT count(*) FROM patient_info WHERE NOT (pid IS NULL OR length(first_name) > 20 OR length(last_name) > 20 OR length(gender) > 1 OR length(address) > 20 OR length(contact_no) > 15 OR length(email) > 30) OR (pid IS NULL OR length(first_name) > 20 OR length(last_name) > 20 OR length(gender) > 1 OR length(address) > 20 OR length(contact_no) > 15 OR length(email) > 30) IS NULL) AS accepted,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_info WHERE NOT (pid IS NULL OR length(first_name) > 20 OR length(last_name) > 20 OR length(gender) > 1 OR length(address) > 20 OR length(contact_no) > 15 OR length(email) > 30) OR (pid IS NULL OR length(first_name) > 20 OR length(last_name) > 20 OR length(gender) > 1 OR length(address) > 20 OR length(contact_no) > 15 OR length(email) > 30) IS NULL)) AS rows_written
    UNION ALL
    SELECT 'dept_info' AS table_name,
           (SELECT count(*) FROM dept_info) AS rows_read,
           (SELECT count(*) FROM dept_info WHERE deptid IS NULL OR length(name) > 25 OR length(specialization) > 15) AS rows_rejected,
           (SELECT count(*) FROM dept_info WHERE NOT (deptid IS NULL OR length(name) > 25 OR length(specialization) > 15) OR (deptid IS NULL OR length(name) > 25 OR length(specialization) > 15) IS NULL) AS accepted,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM dept_info WHERE NOT (deptid IS NULL OR length(name) > 25 OR length(specialization) > 15) OR (deptid IS NULL OR length(name) > 25 OR length(specialization) > 15) IS NULL)) AS rows_written
    UNION ALL
    SELECT 'treatment_costs' AS table_name,
           (SELECT count(*) FROM treatment_costs) AS rows_read,
           (SELECT count(*) FROM treatment_costs WHERE tcid IS NULL OR length(treatment) > 40 OR length(cdtcode) > 6 OR treatment_cost IS NULL) AS rows_rejected,
           (SELECT count(*) FROM treatment_costs WHERE NOT (tcid IS NULL OR length(treatment) > 40 OR length(cdtcode) > 6 OR treatment_cost IS NULL) OR (tcid IS NULL OR length(treatment) > 40 OR length(cdtcode) > 6 OR treatment_cost IS NULL) IS NULL) AS accepted,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM treatment_costs WHERE NOT (tcid IS NULL OR length(treatment) > 40 OR length(cdtcode) > 6 OR treatment_cost IS NULL) OR (tcid IS NULL OR length(treatment) > 40 OR length(cdtcode) > 6 OR treatment_cost IS NULL) IS NULL)) AS rows_written
    UNION ALL
    SELECT 'insurance_info' AS table_name,
           (SELECT count(*) FROM insurance_info) AS rows_read,
           (SELECT count(*) FROM insurance_info WHERE insid IS NULL OR length(company) > 25 OR length(ins_category) > 15 OR length(payment_model) > 25 OR coverage_percentage IS NULL OR discount_percentage IS NULL OR length(plan) > 15) AS rows_rejected,
           (SELECT count(*) FROM insurance_info WHERE NOT (insid IS NULL OR length(company) > 25 OR length(ins_category) > 15 OR length(payment_model) > 25 OR coverage_percentage IS NULL OR discount_percentage IS NULL OR length(plan) > 15) OR (insid IS NULL OR length(company) > 25 OR length(ins_category) > 15 OR length(payment_model) > 25 OR coverage_percentage IS NULL OR discount_percentage IS NULL OR length(plan) > 15) IS NULL) AS accepted,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM insurance_info WHERE NOT (insid IS NULL OR length(company) > 25 OR length(ins_category) > 15 OR length(payment_model) > 25 OR coverage_percentage IS NULL OR discount_percentage IS NULL OR length(plan) > 15) OR (insid IS NULL OR length(company) > 25 OR length(ins_category) > 15 OR length(payment_model) > 25 OR coverage_percentage IS NULL OR discount_percentage IS NULL OR length(plan) > 15) IS NULL)) AS rows_written
    UNION ALL
    SELECT 'consultation_info' AS table_name,
           (SELECT count(*) FROM consultation_info) AS rows_read,
           (SELECT count(*) FROM consultation_info WHERE cid IS NULL OR consultation_fee IS NULL OR length(visit_type) > 25 OR length(chief_complaint) > 25 OR length(medical_history) > 25) AS rows_rejected,
           (SELECT count(*) FROM consultation_info WHERE NOT (cid IS NULL OR consultation_fee IS NULL OR length(visit_type) > 25 OR length(chief_complaint) > 25 OR length(medical_history) > 25) OR (cid IS NULL OR consultation_fee IS NULL OR length(visit_type) > 25 OR length(chief_complaint) > 25 OR length(medical_history) > 25) IS NULL) AS accepted,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM consultation_info WHERE NOT (cid IS NULL OR consultation_fee IS NULL OR length(visit_type) > 25 OR length(chief_complaint) > 25 OR length(medical_history) > 25) OR (cid IS NULL OR consultation_fee IS NULL OR length(visit_type) > 25 OR length(chief_complaint) > 25 OR length(medical_history) > 25) IS NULL)) AS rows_written
    UNION ALL
    SELECT 'doctor_info' AS table_name,
           (SELECT count(*) FROM doctor_info) AS rows_read,
           (SELECT count(*) FROM doctor_info WHERE docid IS NULL OR length(name) > 15) AS rows_rejected,
           (SELECT count(*) FROM doctor_info WHERE NOT (docid IS NULL OR length(name) > 15) OR (docid IS NULL OR length(name) > 15) IS NULL) AS accepted,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM doctor_info WHERE NOT (docid IS NULL OR length(name) > 15) OR (docid IS NULL OR length(name) > 15) IS NULL)) AS rows_written
    UNION ALL
    SELECT 'diagnosis_info' AS table_name,
           (SELECT count(*) FROM diagnosis_info) AS rows_read,
           (SELECT count(*) FROM diagnosis_info WHERE did IS NULL OR length(investigation) > 20 OR length(diagnosis) > 40) AS rows_rejected,
           (SELECT count(*) FROM diagnosis_info WHERE NOT (did IS NULL OR length(investigation) > 20 OR length(diagnosis) > 40) OR (did IS NULL OR length(investigation) > 20 OR length(diagnosis) > 40) IS NULL) AS accepted,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM diagnosis_info WHERE NOT (did IS NULL OR length(investigation) > 20 OR length(diagnosis) > 40) OR (did IS NULL OR length(investigation) > 20 OR length(diagnosis) > 40) IS NULL)) AS rows_written
    UNION ALL
    SELECT 'treatment_info' AS table_name,
           (SELECT count(*) FROM treatment_info) AS rows_read,
           (SELECT count(*) FROM treatment_info WHERE tid IS NULL OR length(prescription) > 50 OR tcid IS NULL) AS rows_rejected,
           (SELECT count(*) FROM treatment_info WHERE NOT (tid IS NULL OR length(prescription) > 50 OR tcid IS NULL) OR (tid IS NULL OR length(prescription) > 50 OR tcid IS NULL) IS NULL) AS accepted,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM treatment_info WHERE NOT (tid IS NULL OR length(prescription) > 50 OR tcid IS NULL) OR (tid IS NULL OR length(prescription) > 50 OR tcid IS NULL) IS NULL)) AS rows_written
    UNION ALL
    SELECT 'billing_info' AS table_name,
           (SELECT count(*) FROM billing_info) AS rows_read,
           (SELECT count(*) FROM billing_info WHERE bid IS NULL OR tid IS NULL OR billing_date IS NULL OR treatment_cost IS NULL OR consultation_fee IS NULL OR gross_amount IS NULL OR insurance_amount IS NULL OR patient_amount IS NULL OR payment_model IS NULL OR length(payment_model) > 25) AS rows_rejected,
           (SELECT count(*) FROM billing_info WHERE NOT (bid IS NULL OR tid IS NULL OR billing_date IS NULL OR treatment_cost IS NULL OR consultation_fee IS NULL OR gross_amount IS NULL OR insurance_amount IS NULL OR patient_amount IS NULL OR payment_model IS NULL OR length(payment_model) > 25) OR (bid IS NULL OR tid IS NULL OR billing_date IS NULL OR treatment_cost IS NULL OR consultation_fee IS NULL OR gross_amount IS NULL OR insurance_amount IS NULL OR patient_amount IS NULL OR payment_model IS NULL OR length(payment_model) > 25) IS NULL) AS accepted,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM billing_info WHERE NOT (bid IS NULL OR tid IS NULL OR billing_date IS NULL OR treatment_cost IS NULL OR consultation_fee IS NULL OR gross_amount IS NULL OR insurance_amount IS NULL OR patient_amount IS NULL OR payment_model IS NULL OR length(payment_model) > 25) OR (bid IS NULL OR tid IS NULL OR billing_date IS NULL OR treatment_cost IS NULL OR consultation_fee IS NULL OR gross_amount IS NULL OR insurance_amount IS NULL OR patient_amount IS NULL OR payment_model IS NULL OR length(payment_model) > 25) IS NULL)) AS rows_written
)
