-- The 33 not-null assertions over the seven models.
WITH stg_cloud_usage AS (
SELECT
  try_strptime(billing_date, '%Y-%m-%d')::DATE AS billing_date,
  provider, service, project, team, environment, region, resource_id,
  usage_quantity, usage_unit, unit_cost, total_cost, currency,
  tag_owner, tag_cost_center, is_tagged
FROM billing_lines
),
stg_projects AS (
SELECT
  project, team, tag_cost_center,
  min(try_strptime(billing_date, '%Y-%m-%d')::DATE) AS first_billing_date,
  max(try_strptime(billing_date, '%Y-%m-%d')::DATE) AS last_billing_date,
  round(sum(total_cost::DECIMAL(28, 10)), 2)::DOUBLE AS total_cost,
  count(DISTINCT resource_id) AS resource_count
FROM billing_lines
GROUP BY project, team, tag_cost_center
),
stg_services AS (
SELECT
  provider, service, usage_unit,
  min(try_strptime(billing_date, '%Y-%m-%d')::DATE) AS first_billing_date,
  max(try_strptime(billing_date, '%Y-%m-%d')::DATE) AS last_billing_date,
  round(sum(total_cost::DECIMAL(28, 10)), 2)::DOUBLE AS total_cost,
  count(*) AS usage_records
FROM billing_lines
GROUP BY provider, service, usage_unit
),
fact_daily_cloud_cost AS (
SELECT
  try_strptime(billing_date, '%Y-%m-%d')::DATE AS billing_date,
  provider, service, project, team, environment, region,
  count(*) AS usage_records,
  round(sum(total_cost::DECIMAL(28, 10)), 2)::DOUBLE AS total_cost
FROM billing_lines
GROUP BY ALL
),
mart_service_spend AS (
WITH g AS (
  SELECT
    service, provider,
    count(*) AS usage_records,
    sum(total_cost::DECIMAL(28, 10)) AS total,
    sum((total_cost::DECIMAL(18, 10) * 10000000000)::HUGEINT) AS units,
    count(total_cost) AS n,
    min(try_strptime(billing_date, '%Y-%m-%d')::DATE) AS first_billing_date,
    max(try_strptime(billing_date, '%Y-%m-%d')::DATE) AS last_billing_date
  FROM billing_lines
  GROUP BY service, provider
)
SELECT
  service, provider, usage_records,
  round(total, 2)::DOUBLE AS total_cost,
  CASE WHEN n > 0 THEN
    (sign(units) * ((2 * abs(units) + n * 100000000) // (2 * n * 100000000)))::DOUBLE / 100
  END AS avg_record_cost,
  first_billing_date, last_billing_date
FROM g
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
mart_cost_anomalies AS (
WITH daily AS (
  SELECT
    try_strptime(billing_date, '%Y-%m-%d')::DATE AS billing_date,
    service, project,
    round(sum(total_cost::DECIMAL(28, 10)), 2) AS daily_cost
  FROM billing_lines
  GROUP BY ALL
), m AS (
  SELECT *,
    (daily_cost * 100)::HUGEINT AS c,
    count(daily_cost) OVER w AS n,
    sum((daily_cost * 100)::HUGEINT) OVER w AS s,
    sum((daily_cost * 100)::HUGEINT * (daily_cost * 100)::HUGEINT) OVER w AS q
  FROM daily
  WINDOW w AS (PARTITION BY service, project ORDER BY billing_date NULLS LAST
               ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING)
), d AS (
  SELECT *, n * c - s AS e, n * q - s * s AS v FROM m
), r AS (
  SELECT *,
    CASE
      WHEN c IS NULL OR n < 2 THEN 'NORMAL'
      WHEN e > 0 AND 4 * e * e * (n - 1) > 36 * n * v THEN 'HIGH'
      WHEN e > 0 AND 4 * e * e * (n - 1) > 25 * n * v THEN 'MEDIUM'
      WHEN e > 0 AND 4 * e * e * (n - 1) > 16 * n * v THEN 'LOW'
      ELSE 'NORMAL'
    END AS anomaly_severity
  FROM d
)
SELECT
  billing_date, service, project,
  daily_cost::DOUBLE AS daily_cost,
  CASE WHEN n > 0 THEN (sign(s) * ((2 * abs(s) + n) // (2 * n)))::DOUBLE / 100 END AS avg_previous_14_days,
  CASE WHEN n > 1 THEN round(sqrt(v::DOUBLE / (n * (n - 1)))) / 100 END AS stddev_previous_14_days,
  CASE WHEN n > 0 THEN (sign(e) * ((2 * abs(e) + n) // (2 * n)))::DOUBLE / 100 + 0.0 END AS anomaly_amount,
  CASE WHEN n > 0 AND s <> 0 THEN
    (sign(e) * sign(s) * ((2 * abs(e) * 10000 + abs(s)) // (2 * abs(s))))::DOUBLE / 100 + 0.0
  END AS anomaly_pct,
  anomaly_severity,
  anomaly_severity <> 'NORMAL' AS is_anomaly
FROM r
),
t AS (
SELECT 'stg_cloud_usage' AS model, 'billing_date' AS column_name, count(*) FILTER (WHERE billing_date IS NULL) AS failures FROM stg_cloud_usage
UNION ALL
SELECT 'stg_cloud_usage' AS model, 'provider' AS column_name, count(*) FILTER (WHERE provider IS NULL) AS failures FROM stg_cloud_usage
UNION ALL
SELECT 'stg_cloud_usage' AS model, 'service' AS column_name, count(*) FILTER (WHERE service IS NULL) AS failures FROM stg_cloud_usage
UNION ALL
SELECT 'stg_cloud_usage' AS model, 'project' AS column_name, count(*) FILTER (WHERE project IS NULL) AS failures FROM stg_cloud_usage
UNION ALL
SELECT 'stg_cloud_usage' AS model, 'environment' AS column_name, count(*) FILTER (WHERE environment IS NULL) AS failures FROM stg_cloud_usage
UNION ALL
SELECT 'stg_cloud_usage' AS model, 'resource_id' AS column_name, count(*) FILTER (WHERE resource_id IS NULL) AS failures FROM stg_cloud_usage
UNION ALL
SELECT 'stg_cloud_usage' AS model, 'total_cost' AS column_name, count(*) FILTER (WHERE total_cost IS NULL) AS failures FROM stg_cloud_usage
UNION ALL
SELECT 'stg_projects' AS model, 'project' AS column_name, count(*) FILTER (WHERE project IS NULL) AS failures FROM stg_projects
UNION ALL
SELECT 'stg_projects' AS model, 'team' AS column_name, count(*) FILTER (WHERE team IS NULL) AS failures FROM stg_projects
UNION ALL
SELECT 'stg_projects' AS model, 'first_billing_date' AS column_name, count(*) FILTER (WHERE first_billing_date IS NULL) AS failures FROM stg_projects
UNION ALL
SELECT 'stg_projects' AS model, 'last_billing_date' AS column_name, count(*) FILTER (WHERE last_billing_date IS NULL) AS failures FROM stg_projects
UNION ALL
SELECT 'stg_projects' AS model, 'total_cost' AS column_name, count(*) FILTER (WHERE total_cost IS NULL) AS failures FROM stg_projects
UNION ALL
SELECT 'stg_projects' AS model, 'resource_count' AS column_name, count(*) FILTER (WHERE resource_count IS NULL) AS failures FROM stg_projects
UNION ALL
SELECT 'stg_services' AS model, 'provider' AS column_name, count(*) FILTER (WHERE provider IS NULL) AS failures FROM stg_services
UNION ALL
SELECT 'stg_services' AS model, 'service' AS column_name, count(*) FILTER (WHERE service IS NULL) AS failures FROM stg_services
UNION ALL
SELECT 'stg_services' AS model, 'usage_unit' AS column_name, count(*) FILTER (WHERE usage_unit IS NULL) AS failures FROM stg_services
UNION ALL
SELECT 'stg_services' AS model, 'first_billing_date' AS column_name, count(*) FILTER (WHERE first_billing_date IS NULL) AS failures FROM stg_services
UNION ALL
SELECT 'stg_services' AS model, 'last_billing_date' AS column_name, count(*) FILTER (WHERE last_billing_date IS NULL) AS failures FROM stg_services
UNION ALL
SELECT 'stg_services' AS model, 'total_cost' AS column_name, count(*) FILTER (WHERE total_cost IS NULL) AS failures FROM stg_services
UNION ALL
SELECT 'stg_services' AS model, 'usage_records' AS column_name, count(*) FILTER (WHERE usage_records IS NULL) AS failures FROM stg_services
UNION ALL
SELECT 'fact_daily_cloud_cost' AS model, 'billing_date' AS column_name, count(*) FILTER (WHERE billing_date IS NULL) AS failures FROM fact_daily_cloud_cost
UNION ALL
SELECT 'fact_daily_cloud_cost' AS model, 'service' AS column_name, count(*) FILTER (WHERE service IS NULL) AS failures FROM fact_daily_cloud_cost
UNION ALL
SELECT 'fact_daily_cloud_cost' AS model, 'project' AS column_name, count(*) FILTER (WHERE project IS NULL) AS failures FROM fact_daily_cloud_cost
UNION ALL
SELECT 'fact_daily_cloud_cost' AS model, 'total_cost' AS column_name, count(*) FILTER (WHERE total_cost IS NULL) AS failures FROM fact_daily_cloud_cost
UNION ALL
SELECT 'mart_service_spend' AS model, 'service' AS column_name, count(*) FILTER (WHERE service IS NULL) AS failures FROM mart_service_spend
UNION ALL
SELECT 'mart_service_spend' AS model, 'total_cost' AS column_name, count(*) FILTER (WHERE total_cost IS NULL) AS failures FROM mart_service_spend
UNION ALL
SELECT 'mart_budget_tracking' AS model, 'project' AS column_name, count(*) FILTER (WHERE project IS NULL) AS failures FROM mart_budget_tracking
UNION ALL
SELECT 'mart_budget_tracking' AS model, 'budget_status' AS column_name, count(*) FILTER (WHERE budget_status IS NULL) AS failures FROM mart_budget_tracking
UNION ALL
SELECT 'mart_cost_anomalies' AS model, 'billing_date' AS column_name, count(*) FILTER (WHERE billing_date IS NULL) AS failures FROM mart_cost_anomalies
UNION ALL
SELECT 'mart_cost_anomalies' AS model, 'service' AS column_name, count(*) FILTER (WHERE service IS NULL) AS failures FROM mart_cost_anomalies
UNION ALL
SELECT 'mart_cost_anomalies' AS model, 'project' AS column_name, count(*) FILTER (WHERE project IS NULL) AS failures FROM mart_cost_anomalies
UNION ALL
SELECT 'mart_cost_anomalies' AS model, 'is_anomaly' AS column_name, count(*) FILTER (WHERE is_anomaly IS NULL) AS failures FROM mart_cost_anomalies
UNION ALL
SELECT 'mart_cost_anomalies' AS model, 'anomaly_severity' AS column_name, count(*) FILTER (WHERE anomaly_severity IS NULL) AS failures FROM mart_cost_anomalies
)
SELECT model, column_name, failures, failures = 0 AS passed FROM t
