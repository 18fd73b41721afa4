-- Typed billing lines: the 16 export columns, ISO date text parsed, every row kept.
SELECT
  try_strptime(billing_date, '%Y-%m-%d')::DATE AS billing_date,
  provider, service, project, team, environment, region, resource_id,
  usage_quantity, usage_unit, unit_cost, total_cost, currency,
  tag_owner, tag_cost_center, is_tagged
FROM billing_lines
