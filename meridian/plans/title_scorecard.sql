-- Scorecard of global titles with at least five distinct weeks.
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
), card AS (
  SELECT show_title, CAST(sum(weekly_hours_viewed) AS BIGINT) AS total_hours, count(DISTINCT week) AS weeks,
         avg(weekly_rank) AS mean_rank, min(weekly_rank) AS best_rank,
         count(DISTINCT CASE WHEN weekly_rank = 1 THEN week END) AS weeks_at_top,
         CAST(sum(cumulative_weeks_in_top_10) AS BIGINT) AS cumulative_sum
  FROM chart GROUP BY show_title HAVING count(DISTINCT week) >= 5
)
SELECT *, (SELECT count(*) FROM card WHERE weeks_at_top > 0) AS toppers FROM card
