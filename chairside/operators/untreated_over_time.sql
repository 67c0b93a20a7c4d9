-- untreated over time
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH treated AS (SELECT did, min(treatment_date) AS first_day FROM treatment_info GROUP BY did),
cases AS (
    SELECT d.diagnosis, lower(rtrim(d.diagnosis)) AS k, t.first_day IS NOT NULL AS done,
           greatest(coalesce(t.first_day, (SELECT max(treatment_date) FROM treatment_info)) - c.visit_date, 0) AS days
    FROM diagnosis_info d
    JOIN consultation_info c ON d.cid = c.cid
    LEFT JOIN treated t ON d.did = t.did
    WHERE c.visit_date IS NOT NULL AND (t.did IS NULL OR t.first_day IS NOT NULL)
),
names AS (SELECT k, min(diagnosis) AS diagnosis FROM cases GROUP BY k),
steps AS (SELECT k, days, count(*) AS treated FROM cases WHERE done GROUP BY k, days),
risks AS (
    SELECT s.k, s.days, s.treated, count(*) AS at_risk
    FROM steps s JOIN cases c ON s.k IS NOT DISTINCT FROM c.k AND c.days >= s.days
    GROUP BY s.k, s.days, s.treated
)
SELECT n.diagnosis, CAST(r.days AS INTEGER) AS days, r.at_risk, r.treated,
       list_reduce(list(1 - r.treated / r.at_risk) OVER (PARTITION BY r.k ORDER BY r.days), lambda a, b: a * b) AS untreated_share
FROM risks r JOIN names n ON r.k IS NOT DISTINCT FROM n.k
