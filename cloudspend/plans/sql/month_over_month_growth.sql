-- Each service's spend per calendar month with the month before and the growth percent.
WITH usage AS (
  SELECT try_strptime(billing_date, '%Y-%m-%d')::DATE AS billing_date, provider, service, project,
    resource_id, total_cost, tag_cost_center, is_tagged
  FROM billing_lines
), g AS (
  SELECT service, date_trunc('month', billing_date)::DATE AS month, round(sum(total_cost::DECIMAL(28, 10)), 2) AS total
  FROM usage WHERE billing_date IS NOT NULL GROUP BY ALL
), j AS (
  SELECT a.service, a.month, a.total, b.total AS prev
  FROM g a LEFT JOIN g b ON a.service IS NOT DISTINCT FROM b.service AND b.month = a.month - INTERVAL 1 MONTH
), c AS (SELECT *, ((total - prev) * 100)::HUGEINT AS p, (prev * 100)::HUGEINT AS w FROM j)
SELECT service, strftime(month, '%Y-%m') AS billing_month, total::DOUBLE AS total_cost, prev::DOUBLE AS previous_total_cost,
  CASE WHEN w IS NOT NULL AND w <> 0 THEN (sign(p) * sign(w) * ((2 * abs(p) * 10000 + abs(w)) // (2 * abs(w))))::DOUBLE / 100 END AS growth_pct
FROM c
