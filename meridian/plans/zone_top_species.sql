-- The five commonest species (ties at the cut kept) in each group of zones, with their share of
-- all trees of known species in the group; a tree counts once per group it lies in. Species is
-- the text after the last hyphen, trimmed and title-cased (a capital at the start and after white
-- space, hyphens and brackets). The pairs placeholder takes the statement in trees_in_zones.sql
-- and the groups placeholder the rows (name, first zone, last zone).
WITH pairs AS ({pairs}),
grp AS (SELECT * FROM (VALUES {groups}) AS g(group_name, lo, hi)),
trees AS (SELECT DISTINCT tree_id, trim(split_part(genusspecies, '-', -1)) AS raw_species FROM tree_points
          WHERE x IS NOT NULL AND y IS NOT NULL),
named AS (
  SELECT tree_id,
         CASE WHEN length(raw_species) > 0 THEN array_to_string(list_transform(string_split(raw_species, ''),
           lambda ch, i: CASE WHEN i = 1 OR string_split(raw_species, '')[i - 1] IN (' ', chr(9), chr(10), chr(13), '-', '(', ')', '[', ']', '{{', '}}')
                         THEN upper(ch) ELSE lower(ch) END), '') END AS species
  FROM trees
), tree_groups AS (
  SELECT DISTINCT p.tree_id, g.group_name FROM pairs AS p JOIN grp AS g ON p.coun_dist BETWEEN g.lo AND g.hi
), counts AS (
  SELECT tg.group_name, n.species, count(*) AS trees
  FROM tree_groups AS tg JOIN named AS n ON n.tree_id = tg.tree_id
  WHERE n.species IS NOT NULL GROUP BY tg.group_name, n.species
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY group_name ORDER BY trees DESC) AS r,
         sum(trees) OVER (PARTITION BY group_name) AS total
  FROM counts
)
SELECT group_name, species, CAST(trees AS BIGINT) AS trees, trees / total AS share FROM ranked WHERE r <= 5
