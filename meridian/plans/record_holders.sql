-- Most cumulative weeks per category; longest film in minutes (half-even rounding).
WITH trimmed AS (
  SELECT * REPLACE (
    regexp_replace(show_title, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS show_title,
    regexp_replace(season_title, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS season_title)
  FROM global_weekly
), chart AS (
  SELECT DISTINCT * REPLACE (
    CASE WHEN show_title IN ('N/A', 'NA', 'n/a') THEN NULL ELSE show_title END AS show_title,
    CASE WHEN season_title IN ('N/A', 'NA', 'n/a') THEN NULL ELSE season_title END AS season_title)
  FROM trimmed
), weeks AS (
  SELECT category, show_title, max(cumulative_weeks_in_top_10) AS value
  FROM chart GROUP BY category, show_title
), minutes AS (
  SELECT show_title, max(CAST(round_even(runtime * 60, 0) AS BIGINT)) AS value
  FROM chart WHERE category LIKE 'Films%' AND runtime IS NOT NULL GROUP BY show_title
)
SELECT 'most_weeks' AS record, w.category, w.show_title, w.value
FROM weeks w WHERE w.value = (SELECT max(value) FROM weeks x WHERE x.category = w.category)
UNION ALL
SELECT 'longest_film', NULL, show_title, value
FROM minutes WHERE value = (SELECT max(value) FROM minutes)
