-- Longest streak of adjacent rows at rank 2 or better, and rows at rank 1.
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
), ordered AS (
  SELECT country_name, show_title, weekly_rank,
         row_number() OVER (PARTITION BY country_name, show_title ORDER BY week, weekly_rank) AS pos
  FROM chart
), islands AS (
  SELECT country_name, show_title,
         pos - row_number() OVER (PARTITION BY country_name, show_title ORDER BY pos) AS island
  FROM ordered WHERE weekly_rank <= 2
), streaks AS (
  SELECT country_name, show_title, max(n) AS top_streak
  FROM (SELECT country_name, show_title, island, count(*) AS n FROM islands
        GROUP BY country_name, show_title, island)
  GROUP BY country_name, show_title
)
SELECT o.country_name, o.show_title, coalesce(max(s.top_streak), 0) AS top_streak,
       count(*) FILTER (WHERE o.weekly_rank = 1) AS weeks_at_top
FROM ordered o LEFT JOIN streaks s USING (country_name, show_title)
GROUP BY o.country_name, o.show_title
