-- Grand totals summed from the daily fact's rounded totals.
WITH fact AS (
  SELECT
    try_strptime(billing_date, '%Y-%m-%d')::DATE AS billing_date,
    count(*) AS usage_records,
    round(sum(total_cost::DECIMAL(28, 10)), 2) AS total_cost
  FROM billing_lines
  GROUP BY try_strptime(billing_date, '%Y-%m-%d')::DATE, provider, service, project, team, environment, region
)
SELECT
  round(sum(total_cost), 2)::DOUBLE AS total_spend,
  sum(usage_records)::BIGINT AS total_records,
  min(billing_date) AS min_date,
  max(billing_date) AS max_date
FROM fact
