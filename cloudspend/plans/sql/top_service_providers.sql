-- The five (service, provider) pairs with most spend.
WITH s AS (
  SELECT service, provider, round(sum(total_cost::DECIMAL(28, 10)), 2)::DOUBLE AS total_cost
  FROM billing_lines
  GROUP BY service, provider
)
SELECT
  row_number() OVER (ORDER BY total_cost DESC NULLS LAST, service NULLS LAST, provider NULLS LAST)::INTEGER AS rank,
  service, provider, total_cost
FROM s
ORDER BY rank
LIMIT 5
