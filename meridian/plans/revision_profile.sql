-- Per series: mean relative revision (100 x revision / level) by year, and mean absolute
-- revision by month and by decade and month. The series placeholder takes the statement in
-- series_revisions.sql.
WITH s AS ({series}),
rows AS (
  SELECT series_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, decade,
         revision, level
  FROM s WHERE revision IS NOT NULL
)
SELECT series_id, 'year' AS grouping, year, CAST(NULL AS VARCHAR) AS decade, CAST(NULL AS INTEGER) AS month,
       avg(CASE WHEN level <> 0 THEN 100.0 * revision / level END) AS value
FROM rows GROUP BY series_id, year
UNION ALL
SELECT series_id, 'month', CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), month, avg(abs(revision))
FROM rows GROUP BY series_id, month
UNION ALL
SELECT series_id, 'decade_month', CAST(NULL AS INTEGER), decade, month, avg(abs(revision))
FROM rows GROUP BY series_id, decade, month
