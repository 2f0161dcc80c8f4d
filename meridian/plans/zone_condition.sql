-- Per zone: trees, dead trees, dead or critical trees and their shares (null without trees), with
-- the zone(s) of the largest dead share flagged. The pairs placeholder takes the statement in
-- trees_in_zones.sql.
WITH pairs AS ({pairs}),
trees AS (SELECT DISTINCT tree_id, tpcondition FROM tree_points WHERE x IS NOT NULL AND y IS NOT NULL),
counts AS (
  SELECT p.coun_dist, count(*) AS trees, count_if(t.tpcondition = 'Dead') AS dead,
         count_if(t.tpcondition IN ('Dead', 'Critical')) AS dead_or_critical
  FROM pairs AS p JOIN trees AS t ON t.tree_id = p.tree_id GROUP BY p.coun_dist
), per AS (
  SELECT z.coun_dist, CAST(coalesce(c.trees, 0) AS BIGINT) AS trees, CAST(coalesce(c.dead, 0) AS BIGINT) AS dead,
         CAST(coalesce(c.dead_or_critical, 0) AS BIGINT) AS dead_or_critical
  FROM council_zones AS z LEFT JOIN counts AS c ON c.coun_dist = z.coun_dist
), shares AS (
  SELECT *, CASE WHEN trees <> 0 THEN dead / trees END AS dead_share,
         CASE WHEN trees <> 0 THEN dead_or_critical / trees END AS poor_share
  FROM per
)
SELECT coun_dist, trees, dead, dead_or_critical, dead_share, poor_share,
       coalesce(dead_share = max(dead_share) OVER (), false) AS worst
FROM shares
