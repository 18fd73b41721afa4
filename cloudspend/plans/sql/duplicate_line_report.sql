-- Rows, distinct line ids, exact repeated rows and re-sent lines per delivery.
WITH lb AS (
  SELECT DISTINCT l.line_id, l.batch_id, b.delivered_at
  FROM billing_lines l LEFT JOIN load_batches b USING (batch_id)
), resent AS (
  SELECT a.batch_id, count(*) AS resent_lines
  FROM lb a
  WHERE EXISTS (SELECT 1 FROM lb e WHERE e.line_id = a.line_id AND e.delivered_at < a.delivered_at)
  GROUP BY a.batch_id
), distinct_rows AS (
  SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT * FROM billing_lines) GROUP BY batch_id
), counts AS (
  SELECT batch_id, count(*) AS row_count, count(DISTINCT line_id) AS distinct_lines
  FROM billing_lines GROUP BY batch_id
)
SELECT c.batch_id, b.source_path, c.row_count, c.distinct_lines,
  c.row_count - d.n AS repeated_rows,
  coalesce(r.resent_lines, 0)::BIGINT AS resent_lines
FROM counts c
JOIN distinct_rows d USING (batch_id)
LEFT JOIN resent r USING (batch_id)
LEFT JOIN load_batches b USING (batch_id)
