-- unpaid patient balance
-- The job's answer in DuckDB SQL, over the clinic tables and payments registered as views under their names.
WITH t AS (SELECT DISTINCT * FROM treatment_info),
p AS (
    SELECT bid, sum(coalesce(amount, 0)) AS paid
    FROM (SELECT DISTINCT * FROM payments)
    WHERE lower(regexp_replace(payer, '^\s+|\s+$', '', 'g')) = 'patient'
    GROUP BY bid
)
SELECT c.pid, strftime(b.billing_date, '%m-%Y') AS month,
       CAST(sum(b.patient_amount) AS DECIMAL(20, 2)) AS billed,
       CAST(sum(coalesce(p.paid, 0)) AS DECIMAL(20, 2)) AS paid,
       CAST(sum(b.patient_amount) - sum(coalesce(p.paid, 0)) AS DECIMAL(20, 2)) AS unpaid
FROM billing_info b
JOIN t ON b.tid = t.tid
JOIN diagnosis_info d ON t.did = d.did
JOIN consultation_info c ON d.cid = c.cid
JOIN patient_info i ON c.pid = i.pid
LEFT JOIN p ON b.bid = p.bid
GROUP BY ALL
