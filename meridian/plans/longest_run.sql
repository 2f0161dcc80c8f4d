-- Longest unbroken weekly run per market and title; all tied leaders.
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
), prev AS (
  SELECT country_name, show_title, week,
         lag(week) OVER (PARTITION BY country_name, show_title ORDER BY week) AS prev_week
  FROM chart
), numbered AS (
  SELECT country_name, show_title, week,
         sum(CASE WHEN prev_week IS NULL OR week - prev_week <> 7 THEN 1 ELSE 0 END)
           OVER (PARTITION BY country_name, show_title ORDER BY week, prev_week NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM prev
), runs AS (
  SELECT country_name, show_title, min(week) AS run_start, max(week) AS run_end,
         count(*) AS run_weeks
  FROM numbered GROUP BY country_name, show_title, run
)
SELECT country_name, show_title, run_start, run_end, run_weeks
FROM runs WHERE run_weeks = (SELECT max(run_weeks) FROM runs)
