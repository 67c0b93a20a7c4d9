-- post payments
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH posted AS (
    SELECT DISTINCT payment_id, bid, lower(regexp_replace(payer, '^\s+|\s+$', '', 'g')) AS payer, amount FROM payments WHERE amount IS NOT NULL
),
sums AS (
    SELECT b.bid,
           coalesce(sum(p.amount) FILTER (payer = 'patient'), 0) AS patient_paid,
           coalesce(sum(p.amount) FILTER (payer = 'insurer'), 0) AS insurer_paid
    FROM billing_info b LEFT JOIN posted p ON b.bid = p.bid
    GROUP BY b.bid
)
SELECT bid, CAST(patient_paid AS DECIMAL(20, 2)) AS patient_paid, CAST(insurer_paid AS DECIMAL(20, 2)) AS insurer_paid,
       CAST(patient_amount - patient_paid AS DECIMAL(20, 2)) AS patient_open,
       CAST(insurance_amount - insurer_paid AS DECIMAL(20, 2)) AS insurer_open
FROM billing_info JOIN sums USING (bid)
