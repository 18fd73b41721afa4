-- Rows, exact spend, exact mean line cost and date range per service and provider.
WITH g AS (
  SELECT
    service, provider,
    count(*) AS usage_records,
    sum(total_cost::DECIMAL(28, 10)) AS total,
    sum((total_cost::DECIMAL(18, 10) * 10000000000)::HUGEINT) AS units,
    count(total_cost) AS n,
    min(try_strptime(billing_date, '%Y-%m-%d')::DATE) AS first_billing_date,
    max(try_strptime(billing_date, '%Y-%m-%d')::DATE) AS last_billing_date
  FROM billing_lines
  GROUP BY service, provider
)
SELECT
  service, provider, usage_records,
  round(total, 2)::DOUBLE AS total_cost,
  CASE WHEN n > 0 THEN
    (sign(units) * ((2 * abs(units) + n * 100000000) // (2 * n * 100000000)))::DOUBLE / 100
  END AS avg_record_cost,
  first_billing_date, last_billing_date
FROM g
