-- The two accepted-values assertions.
WITH stg_cloud_usage AS (
SELECT
  try_strptime(billing_date, '%Y-%m-%d')::DATE AS billing_date,
  provider, service, project, team, environment, region, resource_id,
  usage_quantity, usage_unit, unit_cost, total_cost, currency,
  tag_owner, tag_cost_center, is_tagged
FROM billing_lines
),
mart_budget_tracking AS (
WITH spend AS (
  SELECT project, min(team) AS team, round(sum(total_cost::DECIMAL(28, 10)), 2) AS total
  FROM billing_lines
  GROUP BY project
), b AS (
  SELECT *,
    CASE
      WHEN project IS NULL THEN NULL
      WHEN project = 'analytics-platform' THEN 120000
      WHEN project = 'ml-training' THEN 180000
      WHEN project = 'customer-app' THEN 150000
      WHEN project = 'internal-tools' THEN 75000
      WHEN project = 'data-ingestion' THEN 110000
      ELSE 100000
    END::BIGINT AS budget_amount,
    (total * 100)::HUGEINT AS cents
  FROM spend
)
SELECT
  project, team, total::DOUBLE AS total_cost, budget_amount,
  CASE WHEN budget_amount <> 0 THEN
    (sign(cents) * ((2 * abs(cents) * 100 + budget_amount) // (2 * budget_amount)))::DOUBLE / 100
  END AS budget_used_pct,
  CASE
    WHEN cents IS NULL OR budget_amount IS NULL THEN 'OK'
    WHEN cents > budget_amount * 100 THEN 'OVER_BUDGET'
    WHEN cents >= budget_amount * 80 THEN 'AT_RISK'
    ELSE 'OK'
  END AS budget_status
FROM b
),
t AS (
  SELECT 'stg_cloud_usage' AS model, 'environment' AS column_name,
    count(DISTINCT environment) FILTER (WHERE environment NOT IN ('dev', 'staging', 'prod')) AS failures
  FROM stg_cloud_usage
  UNION ALL
  SELECT 'mart_budget_tracking', 'budget_status',
    count(DISTINCT budget_status) FILTER (WHERE budget_status NOT IN ('OK', 'AT_RISK', 'OVER_BUDGET'))
  FROM mart_budget_tracking
)
SELECT model, column_name, failures, failures = 0 AS passed FROM t
