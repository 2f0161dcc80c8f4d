-- Per title, markets where it was first within its first two appearances.
WITH trimmed AS (
  SELECT * REPLACE (
    regexp_replace(show_title, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS show_title,
    regexp_replace(season_title, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS season_title)
  FROM country_weekly
), chart AS (
  SELECT DISTINCT * REPLACE (
    CASE WHEN show_title IN ('N/A', 'NA', 'n/a') THEN NULL ELSE show_title END AS show_title,
    CASE WHEN season_title IN ('N/A', 'NA', 'n/a') THEN NULL ELSE season_title END AS season_title)
  FROM trimmed
), ordered AS (
  SELECT country_name, show_title, weekly_rank,
         row_number() OVER (PARTITION BY country_name, show_title ORDER BY week, weekly_rank) AS pos
  FROM chart
)
SELECT show_title, count(DISTINCT country_name) AS markets
FROM ordered WHERE pos <= 2 AND weekly_rank = 1
GROUP BY show_title
