-- Markets listing each season in its first week anywhere; the widest seasons.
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
), debut AS (
  SELECT show_title, season_title, min(week) AS debut_week
  FROM chart GROUP BY show_title, season_title
), breadth AS (
  SELECT d.show_title, d.season_title, d.debut_week, count(DISTINCT c.country_name) AS markets
  FROM debut d JOIN chart c
    ON c.show_title IS NOT DISTINCT FROM d.show_title
   AND c.season_title IS NOT DISTINCT FROM d.season_title
   AND c.week = d.debut_week
  GROUP BY d.show_title, d.season_title, d.debut_week
)
SELECT show_title, season_title, debut_week, markets,
       markets = (SELECT max(markets) FROM breadth) AS widest
FROM breadth
