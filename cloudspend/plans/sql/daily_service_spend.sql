-- Exact daily cost per service and project.
SELECT
  try_strptime(billing_date, '%Y-%m-%d')::DATE AS billing_date,
  service, project,
  round(sum(total_cost::DECIMAL(28, 10)), 2)::DOUBLE AS daily_cost
FROM billing_lines
GROUP BY ALL
