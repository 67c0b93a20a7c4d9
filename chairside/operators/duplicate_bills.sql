-- duplicate bills
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH t AS (SELECT DISTINCT * FROM treatment_info),
bb AS (
    SELECT tid, count(*) AS billing_count, string_agg(bid, ',' ORDER BY bid) AS duplicate_bids
    FROM billing_info
    GROUP BY tid
    HAVING count(*) > 1
)
SELECT bb.tid, bb.billing_count, bb.duplicate_bids, p.pid, p.first_name || ' ' || p.last_name AS patient_name
FROM bb
JOIN t ON bb.tid = t.tid
JOIN diagnosis_info d ON t.did = d.did
JOIN consultation_info c ON d.cid = c.cid
JOIN patient_info p ON c.pid = p.pid
