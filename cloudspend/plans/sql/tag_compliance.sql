-- Per project: lines and exact spend, and the untagged part of each.
WITH g AS (
  SELECT project,
    count(*) AS line_count,
    count(*) FILTER (WHERE NOT coalesce(is_tagged, false)) AS untagged_lines,
    coalesce(round(sum(total_cost::DECIMAL(28, 10)), 2), 0) AS total,
    coalesce(round(sum(total_cost::DECIMAL(28, 10)) FILTER (WHERE NOT coalesce(is_tagged, false)), 2), 0) AS untagged
  FROM billing_lines GROUP BY project
), c AS (SELECT *, (untagged * 100)::HUGEINT AS p, (total * 100)::HUGEINT AS w FROM g)
SELECT project, line_count, untagged_lines, total::DOUBLE AS total_cost, untagged::DOUBLE AS untagged_cost,
  CASE WHEN w IS NOT NULL AND w <> 0 THEN (sign(p) * sign(w) * ((2 * abs(p) * 10000 + abs(w)) // (2 * abs(w))))::DOUBLE / 100 END AS untagged_cost_pct
FROM c
