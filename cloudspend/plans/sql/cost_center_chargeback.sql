-- Monthly lines, exact spend and share of the month per cost-center tag.
WITH usage AS (
  SELECT try_strptime(billing_date, '%Y-%m-%d')::DATE AS billing_date, provider, service, project,
    resource_id, total_cost, tag_cost_center, is_tagged
  FROM billing_lines
), g AS (
  SELECT strftime(billing_date, '%Y-%m') AS billing_month, tag_cost_center,
    count(*) AS usage_records, sum(total_cost::DECIMAL(28, 10)) AS total
  FROM usage GROUP BY ALL
), m AS (
  SELECT *, (round(total, 2) * 100)::HUGEINT AS p,
    (round(sum(total) OVER (PARTITION BY billing_month), 2) * 100)::HUGEINT AS w
  FROM g
)
SELECT billing_month, tag_cost_center, usage_records, round(total, 2)::DOUBLE AS total_cost,
  CASE WHEN w IS NOT NULL AND w <> 0 THEN (sign(p) * sign(w) * ((2 * abs(p) * 10000 + abs(w)) // (2 * abs(w))))::DOUBLE / 100 END AS month_share_pct
FROM m
