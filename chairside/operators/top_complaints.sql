-- top complaints
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
WITH g AS (
    SELECT min(chief_complaint) AS label, count(*) AS freq
    FROM consultation_info
    WHERE chief_complaint IS NOT NULL
    GROUP BY lower(rtrim(chief_complaint))
)
SELECT nullif(trim(label), '') AS chief_complaint, freq
FROM g
ORDER BY freq DESC, chief_complaint ASC NULLS FIRST
LIMIT 5
