-- billing exceptions
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH t AS (SELECT DISTINCT * FROM treatment_info),
linked AS (
    SELECT b.bid, b.tid, b.billing_date, b.insurance_amount, b.patient_amount,
           t.treatment_date, i.coverage_percentage
    FROM billing_info b
JOIN t ON b.tid = t.tid
JOIN diagnosis_info d ON t.did = d.did
JOIN consultation_info c ON d.cid = c.cid
JOIN patient_info p ON c.pid = p.pid
JOIN treatment_costs tc ON t.tcid = tc.tcid
    LEFT JOIN insurance_info i ON c.insid = i.insid
),
dup AS (
    SELECT tid FROM billing_info GROUP BY tid HAVING count(*) > 1
)
SELECT DISTINCT rule, tid, bid FROM (
    SELECT 'unbilled' AS rule, t.tid, CAST(NULL AS VARCHAR) AS bid
    FROM t
    JOIN diagnosis_info d ON t.did = d.did
    JOIN consultation_info c ON d.cid = c.cid
    JOIN patient_info p ON c.pid = p.pid
    JOIN treatment_costs tc ON t.tcid = tc.tcid
    WHERE NOT EXISTS (SELECT 1 FROM billing_info b WHERE b.tid = t.tid)
    UNION ALL
    SELECT 'duplicate_bill', b.tid, b.bid
    FROM billing_info b
    WHERE b.tid IN (SELECT tid FROM dup)
      AND EXISTS (SELECT 1 FROM t JOIN diagnosis_info d ON t.did = d.did
                  JOIN consultation_info c ON d.cid = c.cid JOIN patient_info p ON c.pid = p.pid
                  WHERE t.tid = b.tid)
    UNION ALL
    SELECT 'billed_before_treatment', tid, bid FROM linked WHERE billing_date < treatment_date
    UNION ALL
    SELECT 'paid_without_coverage', tid, bid FROM linked WHERE coverage_percentage = 0 AND insurance_amount > 0
    UNION ALL
    SELECT 'nonpositive_patient_amount', tid, bid FROM linked WHERE patient_amount <= 0
)
