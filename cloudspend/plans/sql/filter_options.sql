-- Distinct non-NULL providers, environments and projects of the daily fact.
WITH fact AS (
  SELECT
    try_strptime(billing_date, '%Y-%m-%d')::DATE AS billing_date,
    provider, service, project, team, environment, region,
    count(*) AS usage_records,
    round(sum(total_cost::DECIMAL(28, 10)), 2)::DOUBLE AS total_cost
  FROM billing_lines
  GROUP BY ALL
)
SELECT DISTINCT 'provider' AS dimension, provider AS value FROM fact WHERE provider IS NOT NULL
UNION ALL
SELECT DISTINCT 'environment', environment FROM fact WHERE environment IS NOT NULL
UNION ALL
SELECT DISTINCT 'project', project FROM fact WHERE project IS NOT NULL
