-- The five services with most spend, providers merged, NULL service left out.
WITH s AS (
  SELECT service, coalesce(round(sum(total_cost::DECIMAL(28, 10)), 2), 0)::DOUBLE AS total_cost
  FROM billing_lines
  WHERE service IS NOT NULL
  GROUP BY service
)
SELECT row_number() OVER (ORDER BY total_cost DESC, service)::INTEGER AS rank, service, total_cost
FROM s
ORDER BY rank
LIMIT 5
