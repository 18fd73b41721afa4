-- Lines and exact spend per month, provider and service.
WITH usage AS (
  SELECT try_strptime(billing_date, '%Y-%m-%d')::DATE AS billing_date, provider, service, project,
    resource_id, total_cost, tag_cost_center, is_tagged
  FROM billing_lines
)
SELECT strftime(billing_date, '%Y-%m') AS billing_month, provider, service,
  count(*) AS usage_records,
  round(sum(total_cost::DECIMAL(28, 10)), 2)::DOUBLE AS total_cost
FROM usage
GROUP BY ALL
