-- Untagged spend of each project and month shared out over its cost centers in proportion to their spend.
WITH g AS (
  SELECT strftime(try_strptime(billing_date, '%Y-%m-%d'), '%Y-%m') AS billing_month, project, tag_cost_center,
    (round(coalesce(sum(total_cost::DECIMAL(28, 10)), 0), 2) * 100)::HUGEINT AS direct
  FROM billing_lines GROUP BY ALL
), pools AS (
  SELECT billing_month, project, coalesce(sum(direct) FILTER (WHERE tag_cost_center IS NULL), 0) AS pool,
    coalesce(sum(direct) FILTER (WHERE tag_cost_center IS NOT NULL AND direct > 0), 0) AS tagged
  FROM g GROUP BY ALL
), s AS (
  SELECT g.*, p.pool, p.tagged, tag_cost_center IS NOT NULL AND direct > 0 AS taking,
    CASE WHEN taking THEN abs(pool) * direct // tagged ELSE 0 END AS share,
    CASE WHEN taking THEN abs(pool) * direct % tagged ELSE -1 END AS cut
  FROM g JOIN pools p ON p.billing_month IS NOT DISTINCT FROM g.billing_month AND p.project IS NOT DISTINCT FROM g.project
), r AS (
  SELECT *, row_number() OVER (PARTITION BY billing_month, project ORDER BY cut DESC, tag_cost_center) AS place,
    abs(pool) - sum(share) OVER (PARTITION BY billing_month, project) AS left_over
  FROM s
), a AS (
  SELECT *, CASE
    WHEN taking THEN sign(pool) * (share + CASE WHEN place <= left_over THEN 1 ELSE 0 END)
    WHEN tag_cost_center IS NULL AND tagged > 0 THEN -pool
    ELSE 0 END AS allocated
  FROM r
)
SELECT billing_month, project, tag_cost_center, direct::DOUBLE / 100 AS direct_cost, allocated::DOUBLE / 100 + 0.0 AS allocated_cost,
  (direct + allocated)::DOUBLE / 100 AS charged_cost
FROM a
