-- Days on which a project's budget status changed as its spend added up.
WITH days AS (
  SELECT project, try_strptime(billing_date, '%Y-%m-%d')::DATE AS billing_date, sum(total_cost::DECIMAL(28, 10)) AS cost
  FROM billing_lines WHERE project IS NOT NULL GROUP BY ALL
), spend AS (
  SELECT d.project, d.billing_date, coalesce(b.budget_amount, 100000)::BIGINT AS budget_amount,
    round(sum(d.cost) OVER (PARTITION BY d.project ORDER BY d.billing_date NULLS LAST), 2) AS total
  FROM days d LEFT JOIN project_budgets b ON b.project = d.project
), status AS (
  SELECT *, CASE WHEN total > budget_amount THEN 'OVER_BUDGET' WHEN total * 10 >= budget_amount * 8 THEN 'AT_RISK' ELSE 'OK' END AS budget_status
  FROM spend
), changes AS (
  SELECT *, lag(budget_status, 1, 'OK') OVER (PARTITION BY project ORDER BY billing_date NULLS LAST) AS previous_status FROM status
)
SELECT project, billing_date, previous_status, budget_status, total::DOUBLE AS total_cost, budget_amount
FROM changes WHERE budget_status <> previous_status
