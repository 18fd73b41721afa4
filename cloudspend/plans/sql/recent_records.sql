-- Per view: the 100 most recent typed billing lines passing all three filters.
WITH usage AS (
  SELECT try_strptime(billing_date, '%Y-%m-%d')::DATE AS billing_date,
    provider, service, project, team, environment, region, resource_id, usage_quantity, usage_unit,
    unit_cost, total_cost, currency, tag_owner, tag_cost_center, is_tagged
  FROM billing_lines
)
SELECT * FROM (
  SELECT v.view_id, row_number() OVER (PARTITION BY v.view_id ORDER BY u.billing_date DESC NULLS LAST, u.provider NULLS LAST, u.service NULLS LAST, u.project NULLS LAST, u.team NULLS LAST, u.environment NULLS LAST, u.region NULLS LAST, u.resource_id NULLS LAST, u.usage_quantity NULLS LAST, u.usage_unit NULLS LAST, u.unit_cost NULLS LAST, u.total_cost NULLS LAST, u.currency NULLS LAST, u.tag_owner NULLS LAST, u.tag_cost_center NULLS LAST, u.is_tagged NULLS LAST)::INTEGER AS rank, u.*
  FROM dashboard_views v JOIN usage u ON
    (len(v.providers) = 0 OR list_contains(v.providers, u.provider))
    AND (len(v.environments) = 0 OR list_contains(v.environments, u.environment))
    AND (len(v.projects) = 0 OR list_contains(v.projects, u.project))
) WHERE rank <= 100
