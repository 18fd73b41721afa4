-- Flagged days, and analysts' latest verdicts on them, for nine settings of the anomaly detector.
WITH daily AS (
  SELECT try_strptime(billing_date, '%Y-%m-%d')::DATE AS day, service, project,
    (round(sum(total_cost::DECIMAL(28, 10)), 2) * 100)::HUGEINT AS c
  FROM billing_lines GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY service, project ORDER BY day NULLS LAST) AS place FROM daily
), verdicts AS (
  SELECT billing_date AS day, service, project, verdict FROM (
    SELECT *, row_number() OVER (PARTITION BY billing_date, service, project ORDER BY reviewed_at DESC, verdict = 'confirmed' DESC) AS pick
    FROM (SELECT billing_date, service, project, verdict, reviewed_at FROM anomaly_reviews
          UNION ALL SELECT billing_date, service, project, verdict, reviewed_at FROM routine_reviews)
  ) WHERE pick = 1
), settings AS (
  SELECT * FROM (VALUES (7), (13), (28)) a(lookback_rows), (VALUES (2.0, 16), (2.5, 25), (3.0, 36)) b(threshold, k4)
), moments AS (
  SELECT a.lookback_rows, p.day, p.service, p.project, p.c, p.place,
    count(b.c) AS n, sum(b.c) AS s, sum(b.c * b.c) AS q
  FROM placed p CROSS JOIN (SELECT DISTINCT lookback_rows FROM settings) a
  LEFT JOIN placed b ON b.service IS NOT DISTINCT FROM p.service AND b.project IS NOT DISTINCT FROM p.project
    AND b.place BETWEEN p.place - a.lookback_rows AND p.place - 1
  GROUP BY ALL
), days AS (
  SELECT m.lookback_rows, t.threshold::DOUBLE AS threshold, v.verdict,
    coalesce(m.n > 1 AND m.n * m.c > m.s AND 4 * (m.n * m.c - m.s) * (m.n * m.c - m.s) * (m.n - 1) > t.k4 * m.n * (m.n * m.q - m.s * m.s), false) AS flagged
  FROM moments m JOIN settings t USING (lookback_rows)
  LEFT JOIN verdicts v ON v.day = m.day AND v.service = m.service AND v.project = m.project
), g AS (
  SELECT lookback_rows, threshold, count(*) FILTER (WHERE flagged) AS flagged_days,
    count(*) FILTER (WHERE flagged AND verdict = 'confirmed') AS confirmed_days,
    count(*) FILTER (WHERE flagged AND verdict = 'dismissed') AS dismissed_days,
    count(*) FILTER (WHERE NOT flagged AND verdict = 'confirmed') AS missed_days
  FROM days GROUP BY ALL
)
SELECT *,
  CASE WHEN confirmed_days + dismissed_days > 0 THEN
    ((2 * confirmed_days * 10000 + confirmed_days + dismissed_days) // (2 * (confirmed_days + dismissed_days)))::DOUBLE / 100 END AS precision_pct,
  CASE WHEN confirmed_days + missed_days > 0 THEN
    ((2 * confirmed_days * 10000 + confirmed_days + missed_days) // (2 * (confirmed_days + missed_days)))::DOUBLE / 100 END AS recall_pct
FROM g
