-- care episodes
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH t AS (SELECT DISTINCT tid, did, treatment_date FROM treatment_info WHERE treatment_date IS NOT NULL),
contacts AS (
    SELECT pid, visit_date AS day, 1 AS visit, NULL AS tid FROM consultation_info WHERE pid IS NOT NULL AND visit_date IS NOT NULL
    UNION ALL
    SELECT c.pid, t.treatment_date, 0, t.tid
    FROM t JOIN diagnosis_info d ON t.did = d.did JOIN consultation_info c ON d.cid = c.cid
    WHERE c.pid IS NOT NULL
),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY pid ORDER BY day) > 90 AS apart FROM contacts),
numbered AS (
    SELECT *, 1 + coalesce(sum(CAST(apart AS INTEGER)) OVER (PARTITION BY pid ORDER BY day RANGE UNBOUNDED PRECEDING), 0) AS episode FROM gaps
),
gross AS (SELECT tid, sum(gross_amount) AS billed FROM billing_info GROUP BY tid)
SELECT pid, CAST(episode AS INTEGER) AS episode, min(day) AS first_day, max(day) AS last_day, CAST(sum(visit) AS BIGINT) AS visits,
       count(n.tid) AS treatments, CAST(coalesce(sum(billed), 0) AS DECIMAL(20, 2)) AS billed
FROM numbered n LEFT JOIN gross g ON n.tid = g.tid
GROUP BY pid, episode
