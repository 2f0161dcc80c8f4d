-- Titles debuting below first place in a market and reaching it later.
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
), per AS (
  SELECT country_name, category, show_title, min(week) AS debut_week,
         min(CASE WHEN weekly_rank = 1 THEN week END) AS first_top_week
  FROM chart GROUP BY country_name, category, show_title
), debut AS (
  SELECT p.*, (SELECT min(c.weekly_rank) FROM chart c
               WHERE c.country_name = p.country_name AND c.category = p.category
                 AND c.show_title = p.show_title AND c.week = p.debut_week) AS debut_rank
  FROM per p
), risers AS (
  SELECT * FROM debut WHERE debut_rank > 1 AND first_top_week IS NOT NULL
)
SELECT country_name, category, show_title, debut_week, debut_rank, first_top_week,
       count(*) OVER (PARTITION BY country_name, category) AS risers,
       debut_week = max(debut_week) OVER (PARTITION BY country_name, category) AS latest
FROM risers
