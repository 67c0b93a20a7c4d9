-- unbilled billable treatments
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH t AS (
    SELECT DISTINCT tid, treatment_date, did, tcid FROM treatment_info WHERE treatment_date IS NOT NULL
),
billable AS (
    SELECT t.tid, t.treatment_date, c.cid, tc.treatment_cost, c.consultation_fee,
           i.payment_model, i.coverage_percentage, i.discount_percentage
    FROM t
    JOIN diagnosis_info d ON t.did = d.did
    JOIN consultation_info c ON d.cid = c.cid
    JOIN insurance_info i ON c.insid = i.insid
    JOIN treatment_costs tc ON t.tcid = tc.tcid
    WHERE c.consultation_fee IS NOT NULL AND i.payment_model IS NOT NULL
),
unbilled AS (SELECT * FROM billable WHERE NOT EXISTS (SELECT 1 FROM billing_info b WHERE b.tid = billable.tid))
SELECT * FROM unbilled
