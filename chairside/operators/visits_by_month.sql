-- visits by month
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
SELECT strftime(visit_date, '%m-%Y') AS month, count(*) AS visits
FROM consultation_info
GROUP BY 1
ORDER BY 1 NULLS FIRST
