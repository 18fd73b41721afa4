-- Spend of each billing month as known at the end of each month of loading, from every line's latest row so far.
WITH l AS (
  SELECT line_id, loaded_at, batch_id, total_cost::DECIMAL(28, 10) AS cost,
    date_trunc('month', loaded_at)::DATE AS loaded_month,
    try_strptime(billing_date, '%Y-%m-%d')::DATE AS day
  FROM billing_lines
), months AS (
  SELECT unnest(generate_series(min(loaded_month)::TIMESTAMP, max(loaded_month)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS known FROM l
), latest AS (
  SELECT known, day, cost, row_number() OVER (
    PARTITION BY known, line_id ORDER BY loaded_at DESC, batch_id DESC, cost DESC NULLS LAST, day DESC NULLS LAST
  ) AS pick
  FROM months JOIN l ON loaded_month <= known
), t AS (
  SELECT known, date_trunc('month', day)::DATE AS billed, count(*) AS line_count, round(coalesce(sum(cost), 0), 2) AS total
  FROM latest WHERE pick = 1 GROUP BY ALL
)
SELECT strftime(t.known, '%Y-%m') AS known_month, strftime(t.billed, '%Y-%m') AS billing_month, t.line_count,
  t.total::DOUBLE AS total_cost, (t.total - p.total)::DOUBLE AS revision_cost
FROM t LEFT JOIN t p ON p.known = (t.known - INTERVAL 1 MONTH)::DATE AND p.billed IS NOT DISTINCT FROM t.billed
