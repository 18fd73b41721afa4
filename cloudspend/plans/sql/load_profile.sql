-- Rows, exact spend and billing date range of each delivery.
SELECT
  batch_id,
  count(*) AS row_count,
  coalesce(round(sum(total_cost::DECIMAL(28, 10)), 2), 0)::DOUBLE AS total_cost,
  min(try_strptime(billing_date, '%Y-%m-%d')::DATE) AS min_billing_date,
  max(try_strptime(billing_date, '%Y-%m-%d')::DATE) AS max_billing_date
FROM billing_lines
GROUP BY batch_id
