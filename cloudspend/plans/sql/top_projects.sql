-- The five projects with most spend, summed from the daily fact's rounded totals.
WITH fact AS (
  SELECT project, round(sum(total_cost::DECIMAL(28, 10)), 2) AS total_cost
  FROM billing_lines
  GROUP BY try_strptime(billing_date, '%Y-%m-%d')::DATE, provider, service, project, team, environment, region
), p AS (
  SELECT project, round(sum(total_cost), 2)::DOUBLE AS total_cost FROM fact GROUP BY project
)
SELECT
  row_number() OVER (ORDER BY total_cost DESC NULLS LAST, project NULLS LAST)::INTEGER AS rank,
  project, total_cost
FROM p
ORDER BY rank
LIMIT 5
