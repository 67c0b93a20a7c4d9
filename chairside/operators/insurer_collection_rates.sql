-- insurer collection rates
-- The job's answer in DuckDB SQL, over the clinic tables and payments registered as views under their names.
WITH t AS (SELECT DISTINCT * FROM treatment_info),
p AS (
    SELECT bid, sum(coalesce(amount, 0)) AS paid
    FROM (SELECT DISTINCT * FROM payments)
    WHERE lower(regexp_replace(payer, '^\s+|\s+$', '', 'g')) = 'insurer'
    GROUP BY bid
),
r AS (
    SELECT min(i.company) AS company, count(*) AS bills, sum(b.insurance_amount) AS billed,
           sum(coalesce(p.paid, 0)) AS collected,
           count(*) FILTER (coalesce(p.paid, 0) < b.insurance_amount) AS open_bills
    FROM billing_info b
    JOIN t ON b.tid = t.tid
    JOIN diagnosis_info d ON t.did = d.did
    JOIN consultation_info c ON d.cid = c.cid
    JOIN insurance_info i ON c.insid = i.insid
    LEFT JOIN p ON b.bid = p.bid
    WHERE b.insurance_amount > 0
    GROUP BY lower(rtrim(i.company, ' '))
)
SELECT company, bills, CAST(billed AS DECIMAL(20, 2)) AS billed, CAST(collected AS DECIMAL(20, 2)) AS collected,
       -- whole numbers of cents, so that halves round away from zero exactly
       CAST(sign(collected) * ((CAST(abs(collected) * 100 AS HUGEINT) * 20000 + CAST(billed * 100 AS HUGEINT))
            // (2 * CAST(billed * 100 AS HUGEINT))) AS DECIMAL(18, 0)) * 0.01 AS collection_rate_pct,
       open_bills
FROM r
