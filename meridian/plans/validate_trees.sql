-- One row per distinct tree: position, species (text after the last hyphen, trimmed, title-cased:
-- a capital at the start and after white space, hyphens and brackets), condition, and the reason a
-- row cannot be used (no position, or outside the extent of all zone vertices, edges inside).
WITH trees AS (
  SELECT DISTINCT tree_id, x, y, genusspecies, tpcondition FROM tree_points
), ext AS (
  SELECT min(p.x) AS xmin, max(p.x) AS xmax, min(p.y) AS ymin, max(p.y) AS ymax
  FROM (SELECT unnest(flatten(flatten(geometry))) AS p FROM council_zones)
), named AS (
  SELECT t.*, trim(split_part(genusspecies, '-', -1)) AS raw_species FROM trees AS t
), checked AS (
  SELECT n.tree_id, n.x, n.y,
         CASE WHEN length(raw_species) > 0 THEN array_to_string(list_transform(string_split(raw_species, ''),
           lambda ch, i: CASE WHEN i = 1 OR string_split(raw_species, '')[i - 1] IN (' ', chr(9), chr(10), chr(13), '-', '(', ')', '[', ']', '{', '}')
                         THEN upper(ch) ELSE lower(ch) END), '') END AS species,
         n.tpcondition AS condition,
         CASE WHEN n.x IS NULL OR n.y IS NULL THEN 'no_position'
              WHEN NOT (n.x BETWEEN e.xmin AND e.xmax AND n.y BETWEEN e.ymin AND e.ymax) THEN 'outside_extent' END AS reason
  FROM named AS n CROSS JOIN ext AS e
)
SELECT tree_id, x, y, species, condition, reason IS NULL AS valid, reason FROM checked
