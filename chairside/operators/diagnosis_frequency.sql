-- diagnosis frequency
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
SELECT min(diagnosis) AS diagnosis, count(*) AS cases
FROM diagnosis_info
GROUP BY lower(rtrim(diagnosis))
ORDER BY cases DESC, diagnosis NULLS FIRST
