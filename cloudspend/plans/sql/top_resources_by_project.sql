-- The ten most expensive resources of each project.
WITH g AS (
  SELECT project, resource_id,
    coalesce(round(sum(total_cost::DECIMAL(28, 10)), 2), 0)::DOUBLE AS total_cost, count(*) AS line_count
  FROM billing_lines WHERE resource_id IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
  SELECT project, row_number() OVER (PARTITION BY project ORDER BY total_cost DESC, resource_id)::INTEGER AS rank,
    resource_id, total_cost, line_count
  FROM g
) WHERE rank <= 10
