-- publish clinic release
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH repeated AS (
    SELECT p.pid FROM patient_info p
    JOIN (SELECT contact_no, min(pid) AS first FROM patient_info GROUP BY contact_no) f ON p.contact_no = f.contact_no AND p.pid > f.first
),
lost_policies AS (SELECT insid FROM insurance_info WHERE pid IN (FROM repeated)),
lost_visits AS (SELECT cid FROM consultation_info WHERE pid IN (FROM repeated) OR insid IN (FROM lost_policies)),
lost_diagnoses AS (SELECT did FROM diagnosis_info WHERE cid IN (FROM lost_visits)),
lost_treatments AS (SELECT tid FROM treatment_info WHERE did IN (FROM lost_diagnoses)),
visits AS (SELECT * FROM consultation_info WHERE cid NOT IN (FROM lost_visits)),
treatments AS (SELECT * FROM treatment_info WHERE tid NOT IN (FROM lost_treatments)),
bills AS (SELECT * FROM billing_info WHERE tid NOT IN (FROM lost_treatments)),
t AS (
    SELECT DISTINCT tid, treatment_date, did, tcid FROM treatments WHERE treatment_date IS NOT NULL
),
billable AS (
    SELECT t.tid, t.treatment_date, c.cid, tc.treatment_cost, c.consultation_fee,
           i.payment_model, i.coverage_percentage, i.discount_percentage
    FROM t
    JOIN diagnosis_info d ON t.did = d.did
    JOIN visits c ON d.cid = c.cid
    JOIN insurance_info i ON c.insid = i.insid
    JOIN treatment_costs tc ON t.tcid = tc.tcid
    WHERE c.consultation_fee IS NOT NULL AND i.payment_model IS NOT NULL
),
unbilled AS (SELECT * FROM billable WHERE NOT EXISTS (SELECT 1 FROM bills b WHERE b.tid = billable.tid)),
fee AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY cid ORDER BY treatment_date, tid) = 1 THEN consultation_fee ELSE 0 END AS fee
    FROM unbilled
),
gross AS (
    SELECT *, CAST(treatment_cost + fee AS DECIMAL(10, 2)) AS g, lower(regexp_replace(payment_model, '^\s+|\s+$', '', 'g')) AS m
    FROM fee
)
SELECT bid, tid, billing_date, treatment_cost, consultation_fee, gross_amount, insurance_amount, patient_amount, payment_model, false AS is_new
FROM bills
UNION ALL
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
       payment_model,
       true AS is_new
FROM gross
