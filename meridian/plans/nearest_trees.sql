-- The five nearest distinct trees to each probe by planar distance in EPSG:2263 feet, ties at the
-- cut kept, with their rank. The trees and probes placeholders take projected points (id, x_ft, y_ft).
WITH trees AS ({trees}), probes AS ({probes}),
d AS (
  SELECT p.id AS probe_id, t.id AS tree_id, sqrt(pow(t.x_ft - p.x_ft, 2) + pow(t.y_ft - p.y_ft, 2)) AS distance_ft
  FROM probes AS p CROSS JOIN trees AS t
)
SELECT probe_id, tree_id, distance_ft, CAST(rank() OVER (PARTITION BY probe_id ORDER BY distance_ft) AS INTEGER) AS rank
FROM d
QUALIFY rank() OVER (PARTITION BY probe_id ORDER BY distance_ft) <= 5
