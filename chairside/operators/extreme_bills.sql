-- extreme bills
-- The job's answer in DuckDB SQL, over the clinic tables registered as views under their names.
(SELECT 'Highest Bill' AS category, bid, gross_amount FROM billing_info ORDER BY gross_amount DESC, bid LIMIT 1)
UNION ALL
(SELECT 'Lowest Bill' AS category, bid, gross_amount FROM billing_info ORDER BY gross_amount ASC, bid LIMIT 1)
