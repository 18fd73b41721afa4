-- Off-domain environment and currency values with their row counts.
SELECT 'environment' AS column_name, environment AS value, count(*) AS row_count
FROM billing_lines
WHERE environment IS NOT NULL AND environment NOT IN ('dev', 'staging', 'prod')
GROUP BY environment
UNION ALL
SELECT 'currency', currency, count(*)
FROM billing_lines
WHERE currency IS NOT NULL AND currency <> 'USD'
GROUP BY currency
