-- Spend against the budgets of the budget table (100000 for unlisted projects).
WITH spend AS (
  SELECT project, min(team) AS team, round(sum(total_cost::DECIMAL(28, 10)), 2) AS total
  FROM billing_lines
  GROUP BY project
), b AS (
  SELECT s.*,
    CASE WHEN s.project IS NULL THEN NULL ELSE coalesce(p.budget_amount, 100000) END::BIGINT AS budget_amount,
    (s.total * 100)::HUGEINT AS cents
  FROM spend s LEFT JOIN project_budgets p ON s.project = p.project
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
