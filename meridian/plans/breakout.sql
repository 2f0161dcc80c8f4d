-- Titles of the global list with their first week there and in any market, and the markets that list them.
WITH world AS (
  SELECT split_part(category, ' ', 1) AS kind, trim(show_title) AS show_title, min(week) AS global_debut
  FROM global_weekly WHERE trim(show_title) NOT IN ('N/A', 'NA', 'n/a') GROUP BY ALL
), markets AS (
  SELECT split_part(category, ' ', 1) AS kind, trim(show_title) AS show_title, trim(country_name) AS country_name, min(week) AS first
  FROM country_weekly GROUP BY ALL
)
SELECT kind, show_title, global_debut, min(first) AS market_debut, CAST(global_debut - min(first) AS INTEGER) AS lead_days,
       count(first) AS markets, count(first) FILTER (first < global_debut) AS early_markets
FROM world LEFT JOIN markets USING (kind, show_title) GROUP BY kind, show_title, global_debut
