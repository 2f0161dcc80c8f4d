-- Viewing hours per month and category of the global list, with their texts.
WITH chart AS (
  SELECT week, category, weekly_rank, min(nullif(nullif(nullif(trim(show_title), 'N/A'), 'NA'), 'n/a')) AS show_title,
         max(weekly_hours_viewed) AS hours
  FROM global_weekly GROUP BY ALL
), totals AS (
  SELECT CAST(date_trunc('month', week) AS DATE) AS month, category, count(DISTINCT show_title) AS titles,
         max(week) AS last_week, CAST(sum(hours) AS BIGINT) AS hours
  FROM chart GROUP BY ALL
), figures AS (
  SELECT *, hours / sum(hours) OVER (PARTITION BY month) AS share,
         hours / lag(hours) OVER (PARTITION BY category ORDER BY month) - 1 AS growth,
         CAST(sum(hours) OVER (PARTITION BY category, year(month) ORDER BY month) AS BIGINT) AS year_to_date
  FROM totals
)
SELECT month, CAST(list_position(['Films (English)', 'Films (Non-English)', 'TV (English)', 'TV (Non-English)'], category) AS INTEGER) AS place,
       CASE category WHEN 'Films (English)' THEN 'Films in English' WHEN 'Films (Non-English)' THEN 'Films in other languages'
            WHEN 'TV (English)' THEN 'Series in English' WHEN 'TV (Non-English)' THEN 'Series in other languages' ELSE category END AS heading,
       titles, hours, share, growth, year_to_date,
       strftime(month, '%b %Y') AS month_text, strftime(last_week, '%B %d, %Y') AS last_week_text,
       CASE WHEN hours >= 1e9 THEN format('{:.1f}B', hours / 1e9) WHEN hours >= 1e6 THEN format('{:.1f}M', hours / 1e6)
            WHEN hours >= 1e3 THEN format('{:.1f}K', hours / 1e3) ELSE format('{:.1f}', CAST(hours AS DOUBLE)) END AS hours_text,
       format('{:,.1f}%', share * 100) AS share_text, format('{:,.1f}%', growth * 100) AS growth_text,
       CASE WHEN year_to_date >= 1e9 THEN format('{:,.1f}B', year_to_date / 1e9) WHEN year_to_date >= 1e6 THEN format('{:.1f}M', year_to_date / 1e6)
            WHEN year_to_date >= 1e3 THEN format('{:.1f}K', year_to_date / 1e3) ELSE format('{:.1f}', CAST(year_to_date AS DOUBLE)) END AS year_to_date_text
FROM figures
