-- Date range, exact spend and row count per provider, service and unit.
SELECT
  provider, service, usage_unit,
  min(try_strptime(billing_date, '%Y-%m-%d')::DATE) AS first_billing_date,
  max(try_strptime(billing_date, '%Y-%m-%d')::DATE) AS last_billing_date,
  round(sum(total_cost::DECIMAL(28, 10)), 2)::DOUBLE AS total_cost,
  count(*) AS usage_records
FROM billing_lines
GROUP BY provider, service, usage_unit
