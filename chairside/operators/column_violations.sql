-- column violations
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
SELECT DISTINCT table_name, key_value, column_name, rule FROM (
    SELECT 'patient_info' AS table_name, CAST(pid AS VARCHAR) AS key_value, 'pid' AS column_name, 'not_null' AS rule FROM patient_info WHERE pid IS NULL
    UNION ALL
    SELECT 'patient_info' AS table_name, CAST(pid AS VARCHAR) AS key_value, 'first_name' AS column_name, 'too_long' AS rule FROM patient_info WHERE length(first_name) > 20
    UNION ALL
    SELECT 'patient_info' AS table_name, CAST(pid AS VARCHAR) AS key_value, 'last_name' AS column_name, 'too_long' AS rule FROM patient_info WHERE length(last_name) > 20
    UNION ALL
    SELECT 'patient_info' AS table_name, CAST(pid AS VARCHAR) AS key_value, 'gender' AS column_name, 'too_long' AS rule FROM patient_info WHERE length(gender) > 1
    UNION ALL
    SELECT 'patient_info' AS table_name, CAST(pid AS VARCHAR) AS key_value, 'address' AS column_name, 'too_long' AS rule FROM patient_info WHERE length(address) > 20
    UNION ALL
    SELECT 'patient_info' AS table_name, CAST(pid AS VARCHAR) AS key_value, 'contact_no' AS column_name, 'too_long' AS rule FROM patient_info WHERE length(contact_no) > 15
    UNION ALL
    SELECT 'patient_info' AS table_name, CAST(pid AS VARCHAR) AS key_value, 'email' AS column_name, 'too_long' AS rule FROM patient_info WHERE length(email) > 30
    UNION ALL
    SELECT 'dept_info' AS table_name, CAST(deptid AS VARCHAR) AS key_value, 'deptid' AS column_name, 'not_null' AS rule FROM dept_info WHERE deptid IS NULL
    UNION ALL
    SELECT 'dept_info' AS table_name, CAST(deptid AS VARCHAR) AS key_value, 'name' AS column_name, 'too_long' AS rule FROM dept_info WHERE length(name) > 25
    UNION ALL
    SELECT 'dept_info' AS table_name, CAST(deptid AS VARCHAR) AS key_value, 'specialization' AS column_name, 'too_long' AS rule FROM dept_info WHERE length(specialization) > 15
    UNION ALL
    SELECT 'treatment_costs' AS table_name, CAST(tcid AS VARCHAR) AS key_value, 'tcid' AS column_name, 'not_null' AS rule FROM treatment_costs WHERE tcid IS NULL
    UNION ALL
    SELECT 'treatment_costs' AS table_name, CAST(tcid AS VARCHAR) AS key_value, 'treatment' AS column_name, 'too_long' AS rule FROM treatment_costs WHERE length(treatment) > 40
    UNION ALL
    SELECT 'treatment_costs' AS table_name, CAST(tcid AS VARCHAR) AS key_value, 'cdtcode' AS column_name, 'too_long' AS rule FROM treatment_costs WHERE length(cdtcode) > 6
    UNION ALL
    SELECT 'treatment_costs' AS table_name, CAST(tcid AS VARCHAR) AS key_value, 'treatment_cost' AS column_name, 'not_null' AS rule FROM treatment_costs WHERE treatment_cost IS NULL
    UNION ALL
    SELECT 'insurance_info' AS table_name, CAST(insid AS VARCHAR) AS key_value, 'insid' AS column_name, 'not_null' AS rule FROM insurance_info WHERE insid IS NULL
    UNION ALL
    SELECT 'insurance_info' AS table_name, CAST(insid AS VARCHAR) AS key_value, 'company' AS column_name, 'too_long' AS rule FROM insurance_info WHERE length(company) > 25
    UNION ALL
    SELECT 'insurance_info' AS table_name, CAST(insid AS VARCHAR) AS key_value, 'ins_category' AS column_name, 'too_long' AS rule FROM insurance_info WHERE length(ins_category) > 15
    UNION ALL
    SELECT 'insurance_info' AS table_name, CAST(insid AS VARCHAR) AS key_value, 'payment_model' AS column_name, 'too_long' AS rule FROM insurance_info WHERE length(payment_model) > 25
    UNION ALL
    SELECT 'insurance_info' AS table_name, CAST(insid AS VARCHAR) AS key_value, 'coverage_percentage' AS column_name, 'not_null' AS rule FROM insurance_info WHERE coverage_percentage IS NULL
    UNION ALL
    SELECT 'insurance_info' AS table_name, CAST(insid AS VARCHAR) AS key_value, 'discount_percentage' AS column_name, 'not_null' AS rule FROM insurance_info WHERE discount_percentage IS NULL
    UNION ALL
    SELECT 'insurance_info' AS table_name, CAST(insid AS VARCHAR) AS key_value, 'plan' AS column_name, 'too_long' AS rule FROM insurance_info WHERE length(plan) > 15
    UNION ALL
    SELECT 'consultation_info' AS table_name, CAST(cid AS VARCHAR) AS key_value, 'cid' AS column_name, 'not_null' AS rule FROM consultation_info WHERE cid IS NULL
    UNION ALL
    SELECT 'consultation_info' AS table_name, CAST(cid AS VARCHAR) AS key_value, 'consultation_fee' AS column_name, 'not_null' AS rule FROM consultation_info WHERE consultation_fee IS NULL
    UNION ALL
    SELECT 'consultation_info' AS table_name, CAST(cid AS VARCHAR) AS key_value, 'visit_type' AS column_name, 'too_long' AS rule FROM consultation_info WHERE length(visit_type) > 25
    UNION ALL
    SELECT 'consultation_info' AS table_name, CAST(cid AS VARCHAR) AS key_value, 'chief_complaint' AS column_name, 'too_long' AS rule FROM consultation_info WHERE length(chief_complaint) > 25
    UNION ALL
    SELECT 'consultation_info' AS table_name, CAST(cid AS VARCHAR) AS key_value, 'medical_history' AS column_name, 'too_long' AS rule FROM consultation_info WHERE length(medical_history) > 25
    UNION ALL
    SELECT 'doctor_info' AS table_name, CAST(docid AS VARCHAR) AS key_value, 'docid' AS column_name, 'not_null' AS rule FROM doctor_info WHERE docid IS NULL
    UNION ALL
    SELECT 'doctor_info' AS table_name, CAST(docid AS VARCHAR) AS key_value, 'name' AS column_name, 'too_long' AS rule FROM doctor_info WHERE length(name) > 15
    UNION ALL
    SELECT 'diagnosis_info' AS table_name, CAST(did AS VARCHAR) AS key_value, 'did' AS column_name, 'not_null' AS rule FROM diagnosis_info WHERE did IS NULL
    UNION ALL
    SELECT 'diagnosis_info' AS table_name, CAST(did AS VARCHAR) AS key_value, 'investigation' AS column_name, 'too_long' AS rule FROM diagnosis_info WHERE length(investigation) > 20
    UNION ALL
    SELECT 'diagnosis_info' AS table_name, CAST(did AS VARCHAR) AS key_value, 'diagnosis' AS column_name, 'too_long' AS rule FROM diagnosis_info WHERE length(diagnosis) > 40
    UNION ALL
    SELECT 'treatment_info' AS table_name, CAST(tid AS VARCHAR) AS key_value, 'tid' AS column_name, 'not_null' AS rule FROM treatment_info WHERE tid IS NULL
    UNION ALL
    SELECT 'treatment_info' AS table_name, CAST(tid AS VARCHAR) AS key_value, 'prescription' AS column_name, 'too_long' AS rule FROM treatment_info WHERE length(prescription) > 50
    UNION ALL
    SELECT 'treatment_info' AS table_name, CAST(tid AS VARCHAR) AS key_value, 'tcid' AS column_name, 'not_null' AS rule FROM treatment_info WHERE tcid IS NULL
    UNION ALL
    SELECT 'billing_info' AS table_name, CAST(bid AS VARCHAR) AS key_value, 'bid' AS column_name, 'not_null' AS rule FROM billing_info WHERE bid IS NULL
    UNION ALL
    SELECT 'billing_info' AS table_name, CAST(bid AS VARCHAR) AS key_value, 'tid' AS column_name, 'not_null' AS rule FROM billing_info WHERE tid IS NULL
    UNION ALL
    SELECT 'billing_info' AS table_name, CAST(bid AS VARCHAR) AS key_value, 'billing_date' AS column_name, 'not_null' AS rule FROM billing_info WHERE billing_date IS NULL
    UNION ALL
    SELECT 'billing_info' AS table_name, CAST(bid AS VARCHAR) AS key_value, 'treatment_cost' AS column_name, 'not_null' AS rule FROM billing_info WHERE treatment_cost IS NULL
    UNION ALL
    SELECT 'billing_info' AS table_name, CAST(bid AS VARCHAR) AS key_value, 'consultation_fee' AS column_name, 'not_null' AS rule FROM billing_info WHERE consultation_fee IS NULL
    UNION ALL
    SELECT 'billing_info' AS table_name, CAST(bid AS VARCHAR) AS key_value, 'gross_amount' AS column_name, 'not_null' AS rule FROM billing_info WHERE gross_amount IS NULL
    UNION ALL
    SELECT 'billing_info' AS table_name, CAST(bid AS VARCHAR) AS key_value, 'insurance_amount' AS column_name, 'not_null' AS rule FROM billing_info WHERE insurance_amount IS NULL
    UNION ALL
    SELECT 'billing_info' AS table_name, CAST(bid AS VARCHAR) AS key_value, 'patient_amount' AS column_name, 'not_null' AS rule FROM billing_info WHERE patient_amount IS NULL
    UNION ALL
    SELECT 'billing_info' AS table_name, CAST(bid AS VARCHAR) AS key_value, 'payment_model' AS column_name, 'not_null' AS rule FROM billing_info WHERE payment_model IS NULL
    UNION ALL
    SELECT 'billing_info' AS table_name, CAST(bid AS VARCHAR) AS key_value, 'payment_model' AS column_name, 'too_long' AS rule FROM billing_info WHERE length(payment_model) > 25
)
