-- patients by location
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
SELECT min(address) AS address, count(*) AS patient_count
FROM patient_info
WHERE address IS NOT NULL
GROUP BY lower(rtrim(address))
ORDER BY patient_count DESC, address
