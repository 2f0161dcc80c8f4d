-- Cleaned global list: one row per week, category and rank; smallest title wins.
WITH trimmed AS (
  SELECT * REPLACE (
    regexp_replace(show_title, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS show_title,
    regexp_replace(season_title, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS season_title)
  FROM global_weekly
), cleaned AS (
  SELECT DISTINCT week,
         CASE WHEN category IN ('N/A', 'NA', 'n/a') THEN NULL ELSE category END AS category, weekly_rank,
         CASE WHEN show_title IN ('N/A', 'NA', 'n/a') THEN NULL ELSE show_title END AS show_title,
         CASE WHEN season_title IN ('N/A', 'NA', 'n/a') THEN NULL ELSE season_title END AS season_title,
         weekly_hours_viewed, runtime, weekly_views, cumulative_weeks_in_top_10
  FROM trimmed
)
SELECT week, category, weekly_rank, show_title, season_title, weekly_hours_viewed, runtime,
       CAST(round_even(runtime * 60, 0) AS BIGINT) AS runtime_minutes, weekly_views, cumulative_weeks_in_top_10
FROM cleaned
QUALIFY row_number() OVER (PARTITION BY week, category, weekly_rank
                           ORDER BY show_title NULLS LAST, season_title NULLS FIRST, weekly_hours_viewed NULLS FIRST,
                                    runtime NULLS FIRST, weekly_views NULLS FIRST,
                                    cumulative_weeks_in_top_10 NULLS FIRST) = 1
