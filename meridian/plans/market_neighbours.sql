-- The five markets most similar to each market: weeks per title in common, as a share of the larger of both.
WITH trimmed AS (
  SELECT regexp_replace(country_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS country_name, category,
         regexp_replace(show_title, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS show_title, week
  FROM country_weekly
), weights AS (
  SELECT country_name, category, show_title, count(DISTINCT week) AS weeks
  FROM trimmed WHERE show_title NOT IN ('N/A', 'NA', 'n/a') GROUP BY ALL
), markets AS (
  SELECT DISTINCT country_name FROM weights
), titles AS (
  SELECT DISTINCT category, show_title FROM weights
), grid AS (
  SELECT country_name, category, show_title, coalesce(weeks, 0) AS weeks
  FROM markets CROSS JOIN titles LEFT JOIN weights USING (country_name, category, show_title)
), pairs AS (
  SELECT a.country_name, b.country_name AS neighbour,
         sum(least(a.weeks, b.weeks)) / sum(greatest(a.weeks, b.weeks)) AS similarity,
         count(*) FILTER (a.weeks > 0 AND b.weeks > 0) AS shared_titles
  FROM grid AS a JOIN grid AS b USING (category, show_title)
  WHERE a.country_name <> b.country_name GROUP BY ALL
)
SELECT country_name, neighbour, similarity, shared_titles,
       CAST(rank() OVER (PARTITION BY country_name ORDER BY similarity DESC) AS INTEGER) AS rank
FROM pairs WHERE shared_titles > 0
QUALIFY rank() OVER (PARTITION BY country_name ORDER BY similarity DESC) <= 5
