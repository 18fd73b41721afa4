-- Per view: budget rows of its projects ranked by share of budget used.
WITH budget AS (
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
)
SELECT v.view_id,
  row_number() OVER (PARTITION BY v.view_id ORDER BY b.budget_used_pct DESC NULLS LAST, b.project NULLS LAST)::INTEGER AS rank,
  b.*
FROM dashboard_views v JOIN budget b ON len(v.projects) = 0 OR list_contains(v.projects, b.project)
