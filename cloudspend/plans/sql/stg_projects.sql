-- Date range, exact spend and distinct resources per project, team and cost center.
SELECT
  project, team, tag_cost_center,
  min(try_strptime(billing_date, '%Y-%m-%d')::DATE) AS first_billing_date,
  max(try_strptime(billing_date, '%Y-%m-%d')::DATE) AS last_billing_date,
  round(sum(total_cost::DECIMAL(28, 10)), 2)::DOUBLE AS total_cost,
  count(DISTINCT resource_id) AS resource_count
FROM billing_lines
GROUP BY project, team, tag_cost_center
