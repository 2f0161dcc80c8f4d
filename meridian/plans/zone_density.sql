-- Trees per zone and per square mile (shape_area / 27,878,400), zones without trees included, with
-- the densest zone(s) flagged. The pairs placeholder takes the statement in trees_in_zones.sql.
WITH pairs AS ({pairs}),
counts AS (SELECT coun_dist, count(*) AS trees FROM pairs GROUP BY coun_dist),
per AS (
  SELECT z.coun_dist, CAST(coalesce(c.trees, 0) AS BIGINT) AS trees, z.shape_area / 27878400 AS sq_miles
  FROM council_zones AS z LEFT JOIN counts AS c ON c.coun_dist = z.coun_dist
), dens AS (
  SELECT *, CASE WHEN sq_miles <> 0 THEN trees / sq_miles END AS density FROM per
)
SELECT coun_dist, trees, sq_miles, density, coalesce(density = max(density) OVER (), false) AS leader FROM dens
