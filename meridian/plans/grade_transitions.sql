-- Pairs of a site's inspections and their next ones, counted per district of the earlier one and both grades.
WITH clean AS ({clean}), pairs AS (
  SELECT district_id, grade AS from_grade, lead(grade) OVER w AS to_grade,
         date_diff('day', inspection_date, lead(inspection_date) OVER w) AS days
  FROM clean WINDOW w AS (PARTITION BY camis ORDER BY inspection_date)
), counts AS (
  SELECT district_id, from_grade, to_grade, count(*) AS pairs, CAST(median(days) AS DOUBLE) AS median_days
  FROM pairs WHERE to_grade IS NOT NULL GROUP BY ALL
)
SELECT district_id, from_grade, to_grade, pairs,
       CAST(pairs AS DOUBLE) / sum(pairs) OVER (PARTITION BY district_id, from_grade) AS share, median_days
FROM counts
