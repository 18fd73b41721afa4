-- Lines and exact spend per billing day and days between usage and loading.
WITH d AS (
  SELECT try_strptime(billing_date, '%Y-%m-%d')::DATE AS billing_date, loaded_at, total_cost
  FROM billing_lines
)
SELECT
  billing_date,
  (loaded_at::DATE - billing_date)::INTEGER AS days_late,
  count(*) AS line_count,
  coalesce(round(sum(total_cost::DECIMAL(28, 10)), 2), 0)::DOUBLE AS total_cost
FROM d
WHERE billing_date IS NOT NULL
GROUP BY ALL
