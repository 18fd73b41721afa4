-- Per view: the ten service rows with most spend among its providers.
WITH spend AS (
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
),
mart AS (
  SELECT
    service, provider, usage_records,
    round(total, 2)::DOUBLE AS total_cost,
    CASE WHEN n > 0 THEN
      (sign(units) * ((2 * abs(units) + n * 100000000) // (2 * n * 100000000)))::DOUBLE / 100
    END AS avg_record_cost,
    first_billing_date, last_billing_date
  FROM spend
),
ranked AS (
  SELECT v.view_id,
    row_number() OVER (PARTITION BY v.view_id
                       ORDER BY m.total_cost DESC NULLS LAST, m.service NULLS LAST, m.provider NULLS LAST)::INTEGER AS rank,
    m.*
  FROM dashboard_views v JOIN mart m ON len(v.providers) = 0 OR list_contains(v.providers, m.provider)
)
SELECT * FROM ranked WHERE rank <= 10
