-- Per view: the billing day span and its labels.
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
SELECT
  v.view_id,
  (t.d2 - t.d1 + 1)::INTEGER AS billing_days,
  coalesce((t.d2 - t.d1 + 1)::VARCHAR || ' days', 'No data') AS billing_window_text,
  coalesce(strftime(t.d1, '%Y-%m-%d') || ' → ' || strftime(t.d2, '%Y-%m-%d'), 'No data available') AS billing_window_dates
FROM dashboard_views v
LEFT JOIN (SELECT view_id, min(billing_date) AS d1, max(billing_date) AS d2 FROM passing GROUP BY view_id) t USING (view_id)
