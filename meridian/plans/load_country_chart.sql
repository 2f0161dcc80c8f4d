-- Cleaned per-market lists: one row per market, week, category and rank; smallest title wins.
WITH trimmed AS (
  SELECT * REPLACE (
    regexp_replace(show_title, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS show_title,
    regexp_replace(season_title, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS season_title,
    regexp_replace(country_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS country_name)
  FROM country_weekly
), cleaned AS (
  SELECT DISTINCT * REPLACE (
    CASE WHEN show_title IN ('N/A', 'NA', 'n/a') THEN NULL ELSE show_title END AS show_title,
    CASE WHEN season_title IN ('N/A', 'NA', 'n/a') THEN NULL ELSE season_title END AS season_title,
    CASE WHEN country_name IN ('N/A', 'NA', 'n/a') THEN NULL ELSE country_name END AS country_name)
  FROM trimmed
)
SELECT country_name, country_iso2, week, category, weekly_rank, show_title, season_title, cumulative_weeks_in_top_10
FROM cleaned
QUALIFY row_number() OVER (PARTITION BY country_name, week, category, weekly_rank
                           ORDER BY show_title NULLS LAST, country_iso2 NULLS FIRST, season_title NULLS FIRST,
                                    cumulative_weeks_in_top_10 NULLS FIRST) = 1
