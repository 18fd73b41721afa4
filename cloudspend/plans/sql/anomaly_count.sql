-- Number of days flagged as cost anomalies.
SELECT count(*) FILTER (WHERE is_anomaly) AS anomaly_count FROM (
WITH daily AS (
  SELECT
    try_strptime(billing_date, '%Y-%m-%d')::DATE AS billing_date,
    service, project,
    round(sum(total_cost::DECIMAL(28, 10)), 2) AS daily_cost
  FROM billing_lines
  GROUP BY ALL
), m AS (
  SELECT *,
    (daily_cost * 100)::HUGEINT AS c,
    count(daily_cost) OVER w AS n,
    sum((daily_cost * 100)::HUGEINT) OVER w AS s,
    sum((daily_cost * 100)::HUGEINT * (daily_cost * 100)::HUGEINT) OVER w AS q
  FROM daily
  WINDOW w AS (PARTITION BY service, project ORDER BY billing_date NULLS LAST
               ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING)
), d AS (
  SELECT *, n * c - s AS e, n * q - s * s AS v FROM m
), r AS (
  SELECT *,
    CASE
      WHEN c IS NULL OR n < 2 THEN 'NORMAL'
      WHEN e > 0 AND 4 * e * e * (n - 1) > 36 * n * v THEN 'HIGH'
      WHEN e > 0 AND 4 * e * e * (n - 1) > 25 * n * v THEN 'MEDIUM'
      WHEN e > 0 AND 4 * e * e * (n - 1) > 16 * n * v THEN 'LOW'
      ELSE 'NORMAL'
    END AS anomaly_severity
  FROM d
)
SELECT
  billing_date, service, project,
  daily_cost::DOUBLE AS daily_cost,
  CASE WHEN n > 0 THEN (sign(s) * ((2 * abs(s) + n) // (2 * n)))::DOUBLE / 100 END AS avg_previous_14_days,
  CASE WHEN n > 1 THEN round(sqrt(v::DOUBLE / (n * (n - 1)))) / 100 END AS stddev_previous_14_days,
  CASE WHEN n > 0 THEN (sign(e) * ((2 * abs(e) + n) // (2 * n)))::DOUBLE / 100 + 0.0 END AS anomaly_amount,
  CASE WHEN n > 0 AND s <> 0 THEN
    (sign(e) * sign(s) * ((2 * abs(e) * 10000 + abs(s)) // (2 * abs(s))))::DOUBLE / 100 + 0.0
  END AS anomaly_pct,
  anomaly_severity,
  anomaly_severity <> 'NORMAL' AS is_anomaly
FROM r
)
