-- Yearly hours and views per global title, views estimated from hours and runtime.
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
)
SELECT show_title, CAST(year(week) AS INTEGER) AS year,
       CAST(sum(weekly_hours_viewed) AS BIGINT) AS total_hours,
       coalesce(sum(coalesce(CAST(weekly_views AS DOUBLE),
                             CASE WHEN runtime <> 0 THEN weekly_hours_viewed / runtime END)), 0) AS total_views,
       count(*) FILTER (WHERE weekly_views IS NULL AND runtime IS NOT NULL AND runtime <> 0) AS estimated_rows
FROM chart GROUP BY show_title, year(week)
