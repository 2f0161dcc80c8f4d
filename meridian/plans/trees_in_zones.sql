-- Every (tree, zone) pair where a distinct tree with a position lies in one of the zone's parts:
-- on an edge of any ring, or an odd number of ring crossings by a ray to the right (holes are
-- rings after the first, so a point strictly inside a hole has an even count).
WITH trees AS (
  SELECT DISTINCT tree_id, x, y FROM tree_points WHERE x IS NOT NULL AND y IS NOT NULL
), parts AS (
  SELECT coun_dist, unnest(geometry) AS rings, unnest(generate_series(1, len(geometry))) AS part FROM council_zones
), rings AS (
  SELECT coun_dist, part, unnest(rings) AS pts FROM parts
), edges AS (
  SELECT coun_dist, part, pts[i].x AS x1, pts[i].y AS y1, pts[i + 1].x AS x2, pts[i + 1].y AS y2
  FROM rings CROSS JOIN LATERAL generate_series(1, len(pts) - 1) AS g(i)
), real_edges AS (
  SELECT * FROM edges WHERE NOT (x1 = x2 AND y1 = y2)
), tested AS (
  SELECT t.tree_id, e.coun_dist, e.part,
         bool_or((e.x2 - e.x1) * (t.y - e.y1) - (e.y2 - e.y1) * (t.x - e.x1) = 0
                 AND t.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)) AS on_edge,
         sum(CASE WHEN (e.y1 > t.y) <> (e.y2 > t.y)
                   AND t.x < e.x1 + (t.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS crossings
  FROM trees AS t JOIN real_edges AS e ON t.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
  GROUP BY t.tree_id, e.coun_dist, e.part
)
SELECT DISTINCT tree_id, CAST(coun_dist AS INTEGER) AS coun_dist FROM tested WHERE on_edge OR crossings % 2 = 1
