-- Cost of each resource on every flagged day against its mean over the up to 13 days before.
WITH usage AS (
  SELECT try_strptime(billing_date, '%Y-%m-%d')::DATE AS day, service, project, resource_id, total_cost::DECIMAL(28, 10) AS cost
  FROM billing_lines
), daily AS (
  SELECT day, service, project, round(sum(cost), 2) AS daily_cost FROM usage GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY service, project ORDER BY day NULLS LAST) AS place,
    count(daily_cost) OVER w AS n,
    sum((daily_cost * 100)::HUGEINT) OVER w AS s,
    sum((daily_cost * 100)::HUGEINT * (daily_cost * 100)::HUGEINT) OVER w AS q
  FROM daily
  WINDOW w AS (PARTITION BY service, project ORDER BY day NULLS LAST ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING)
), flagged AS (
  SELECT * FROM (SELECT *, n * (daily_cost * 100)::HUGEINT - s AS e, n * q - s * s AS v FROM placed)
  WHERE n > 1 AND e > 0 AND 4 * e * e * (n - 1) > 16 * n * v
), sums AS (
  SELECT f.day AS billing_date, f.service, f.project, u.resource_id, f.n,
    coalesce(sum(u.cost) FILTER (WHERE p.place = f.place), 0) AS own,
    coalesce(sum(u.cost) FILTER (WHERE p.place < f.place), 0) AS before
  FROM flagged f
  JOIN placed p ON p.service IS NOT DISTINCT FROM f.service AND p.project IS NOT DISTINCT FROM f.project
    AND p.place BETWEEN f.place - 13 AND f.place AND p.daily_cost IS NOT NULL
  JOIN usage u ON u.service IS NOT DISTINCT FROM p.service AND u.project IS NOT DISTINCT FROM p.project AND u.day IS NOT DISTINCT FROM p.day
  GROUP BY ALL
), units AS (
  SELECT *, (before * 10000000000)::HUGEINT AS b, (own * 10000000000)::HUGEINT * n - (before * 10000000000)::HUGEINT AS x, n::HUGEINT * 100000000 AS m
  FROM sums
)
SELECT billing_date, service, project, resource_id, round(own, 2)::DOUBLE AS day_cost,
  (sign(b) * ((2 * abs(b) + m) // (2 * m)))::DOUBLE / 100 AS baseline_cost,
  (sign(x) * ((2 * abs(x) + m) // (2 * m)))::DOUBLE / 100 AS excess_cost
FROM units
