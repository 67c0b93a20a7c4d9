-- billing lag stats
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH t AS (SELECT DISTINCT tid, treatment_date FROM treatment_info),
r AS (
    SELECT b.payment_model, date_diff('day', t.treatment_date, b.billing_date) AS lag
    FROM billing_info b JOIN t ON b.tid = t.tid
),
g AS (
    SELECT min(payment_model) AS payment_model, count(*) AS bills, sum(lag) AS s, count(lag) AS n,
           min(lag) AS mn, max(lag) AS mx
    FROM r
    GROUP BY lower(rtrim(payment_model))
)
SELECT payment_model, bills,
       CASE WHEN n = 0 THEN NULL
            ELSE CAST(CAST(sign(s) * ((2 * abs(s) * 100 + n) // (2 * n)) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(12, 2))
       END AS avg_lag_days,
       CAST(mn AS INTEGER) AS min_lag_days,
       CAST(mx AS INTEGER) AS max_lag_days
FROM g
ORDER BY bills DESC, payment_model NULLS FIRST
