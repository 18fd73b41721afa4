-- Projects per budget status of the built-in budgets.
WITH spend AS (
  SELECT project, (round(sum(total_cost::DECIMAL(28, 10)), 2) * 100)::HUGEINT AS cents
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
    END AS budget_amount
  FROM spend
)
SELECT
  CASE
    WHEN cents IS NULL OR budget_amount IS NULL THEN 'OK'
    WHEN cents > budget_amount * 100 THEN 'OVER_BUDGET'
    WHEN cents >= budget_amount * 80 THEN 'AT_RISK'
    ELSE 'OK'
  END AS budget_status,
  count(*) AS project_count
FROM b
GROUP BY 1
