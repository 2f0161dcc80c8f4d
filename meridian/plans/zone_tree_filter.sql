-- Trees lying in any chosen zone (edges included), each once, with their columns. The pairs
-- placeholder takes the statement in trees_in_zones.sql and the chosen placeholder the zone ids.
WITH pairs AS ({pairs}),
picked AS (SELECT DISTINCT tree_id FROM pairs WHERE coun_dist IN ({chosen}))
SELECT DISTINCT t.tree_id, t.genusspecies, t.tpcondition, t.x, t.y
FROM tree_points AS t JOIN picked AS p ON p.tree_id = t.tree_id
