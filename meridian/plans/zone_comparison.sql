-- Chosen zones side by side: trees, trees per square mile rounded half-even to 0.1, share of
-- trees dead or critical, and the zone's density rank among all zones. The pairs placeholder
-- takes the statement in trees_in_zones.sql and the chosen placeholder the zone ids.
WITH pairs AS ({pairs}),
trees AS (SELECT DISTINCT tree_id, tpcondition FROM tree_points WHERE x IS NOT NULL AND y IS NOT NULL),
counts AS (
  SELECT p.coun_dist, count(*) AS trees, count_if(t.tpcondition IN ('Dead', 'Critical')) AS poor
  FROM pairs AS p JOIN trees AS t ON t.tree_id = p.tree_id GROUP BY p.coun_dist
), per AS (
  SELECT z.coun_dist, CAST(coalesce(c.trees, 0) AS BIGINT) AS trees, coalesce(c.poor, 0) AS poor,
         z.shape_area / 27878400 AS sq_miles
  FROM council_zones AS z LEFT JOIN counts AS c ON c.coun_dist = z.coun_dist
), dens AS (
  SELECT *, CASE WHEN sq_miles <> 0 THEN trees / sq_miles END AS density FROM per
), ranked AS (
  SELECT *, rank() OVER (ORDER BY density DESC NULLS LAST) AS density_rank FROM dens
)
SELECT coun_dist, trees, round_even(density, 1) AS tree_density,
       CASE WHEN trees <> 0 THEN poor / trees END AS poor_share, CAST(density_rank AS INTEGER) AS density_rank
FROM ranked WHERE coun_dist IN ({chosen})
