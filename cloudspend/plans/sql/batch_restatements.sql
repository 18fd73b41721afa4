-- Line items whose cost changed from one delivery to the next.
WITH per_delivery AS (
  SELECT line_id, batch_id, loaded_at, total_cost
  FROM (
    SELECT line_id, batch_id, loaded_at, total_cost,
      row_number() OVER (PARTITION BY line_id, batch_id
                         ORDER BY loaded_at DESC, total_cost DESC NULLS LAST) AS pick
    FROM billing_lines
  )
  WHERE pick = 1
), ordered AS (
  SELECT *,
    lag(batch_id) OVER w AS previous_batch_id,
    lag(total_cost) OVER w AS previous_total_cost,
    row_number() OVER w AS seq
  FROM per_delivery
  WINDOW w AS (PARTITION BY line_id ORDER BY loaded_at, batch_id)
)
SELECT o.line_id, o.previous_batch_id, o.batch_id, o.previous_total_cost, o.total_cost, b.source_path
FROM ordered o LEFT JOIN load_batches b USING (batch_id)
WHERE o.seq > 1 AND o.total_cost IS DISTINCT FROM o.previous_total_cost
