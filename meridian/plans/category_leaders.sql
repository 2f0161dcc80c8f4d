-- Title(s) with the most total hours per global category.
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
), totals AS (
  SELECT category, show_title, CAST(sum(weekly_hours_viewed) AS BIGINT) AS total_hours
  FROM chart GROUP BY category, show_title
)
SELECT category, show_title, total_hours FROM totals t
WHERE total_hours = (SELECT max(total_hours) FROM totals x WHERE x.category = t.category)
