-- Per view and dated day: spend of the passing rows.
WITH fact AS (
  SELECT
    try_strptime(billing_date, '%Y-%m-%d')::DATE AS billing_date,
    provider, service, project, team, environment, region,
    count(*) AS usage_records,
    round(sum(total_cost::DECIMAL(28, 10)), 2)::DOUBLE AS total_cost
  FROM billing_lines
  GROUP BY ALL
),
passing AS (
  SELECT v.view_id, f.*
  FROM dashboard_views v JOIN fact f ON
    (len(v.providers) = 0 OR list_contains(v.providers, f.provider))
    AND (len(v.environments) = 0 OR list_contains(v.environments, f.environment))
    AND (len(v.projects) = 0 OR list_contains(v.projects, f.project))
)
SELECT view_id, billing_date, coalesce(round(sum(total_cost::DECIMAL(38, 10)), 2), 0)::DOUBLE AS total_cost
FROM passing WHERE billing_date IS NOT NULL
GROUP BY view_id, billing_date
