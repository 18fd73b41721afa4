-- Daily row count and exact spend per day and six dimensions.
SELECT
  try_strptime(billing_date, '%Y-%m-%d')::DATE AS billing_date,
  provider, service, project, team, environment, region,
  count(*) AS usage_records,
  round(sum(total_cost::DECIMAL(28, 10)), 2)::DOUBLE AS total_cost
FROM billing_lines
GROUP BY ALL
