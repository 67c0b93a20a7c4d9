-- billed by payment model
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH new_bills AS (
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
    unbilled AS (SELECT * FROM billable WHERE NOT EXISTS (SELECT 1 FROM billing_info b WHERE b.tid = billable.tid)),
    fee AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY cid ORDER BY treatment_date, tid) = 1 THEN consultation_fee ELSE 0 END AS fee
    FROM unbilled
),
gross AS (
    SELECT *, CAST(treatment_cost + fee AS DECIMAL(10, 2)) AS g, lower(regexp_replace(payment_model, '^\s+|\s+$', '', 'g')) AS m
    FROM fee
)
SELECT 'B' || tid AS bid,
       tid,
       treatment_date + CAST(CAST(('0x' || substr(md5(tid), 1, 8)) AS BIGINT) % 8 AS INTEGER) AS billing_date,
       treatment_cost,
       CAST(fee AS DECIMAL(8, 2)) AS consultation_fee,
       g AS gross_amount,
       CAST(round_even(CASE WHEN m = 'copay' THEN g * coverage_percentage * 0.01 ELSE 0 END, 2) AS DECIMAL(10, 2))
           AS insurance_amount,
       CAST(round_even(CASE WHEN m = 'copay' THEN g - g * coverage_percentage * 0.01
                            WHEN m = 'dental discount' THEN g - g * discount_percentage * 0.01
                            ELSE g END, 2) AS DECIMAL(10, 2)) AS patient_amount,
       payment_model
FROM gross
),
all_bills AS (
    SELECT bid, tid, billing_date, treatment_cost, consultation_fee, gross_amount, insurance_amount,
           patient_amount, payment_model FROM billing_info
    UNION ALL
    SELECT * FROM new_bills
),
g AS (
    SELECT min(payment_model) AS payment_model, count(*) AS total_bills, sum(gross_amount) AS gross,
           sum(insurance_amount) AS ins, sum(patient_amount) AS pat
    FROM all_bills
    GROUP BY lower(rtrim(payment_model))
)
SELECT payment_model, total_bills,
       CAST(gross AS DECIMAL(20, 2)) AS gross_revenue,
       CAST(ins AS DECIMAL(20, 2)) AS insurance_revenue,
       CAST(pat AS DECIMAL(20, 2)) AS patient_revenue,
       CAST(CAST(sign(gross) * ((2 * abs(CAST(gross * 100 AS HUGEINT)) + total_bills) // (2 * total_bills))
            AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(14, 2)) AS avg_bill_amount
FROM g
ORDER BY gross_revenue DESC, payment_model NULLS FIRST
