-- Distinct weeks and last week per market, short of 200 weeks, number of markets.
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
)
SELECT country_name, count(DISTINCT week) AS weeks, max(week) AS last_week,
       count(DISTINCT week) < 200 AS short,
       (SELECT count(DISTINCT country_name) FROM chart) AS markets
FROM chart GROUP BY country_name
