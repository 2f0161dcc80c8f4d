-- Per series: mean and median monthly change, share of rises, months of the largest and smallest
-- change (earliest on ties), mean absolute and mean relative revision. The series placeholder
-- takes the statement in series_revisions.sql.
WITH s AS ({series}),
changes AS (
  SELECT series_id, avg(monthly_change) AS mean_change,
         quantile_cont(monthly_change, 0.5) AS median_change,
         100.0 * avg(CASE WHEN monthly_change > 0 THEN 1.0 ELSE 0.0 END) AS pct_positive,
         max(monthly_change) AS hi, min(monthly_change) AS lo
  FROM s WHERE monthly_change IS NOT NULL GROUP BY series_id
), extremes AS (
  SELECT c.series_id,
         min(CASE WHEN s.monthly_change = c.hi THEN s.date END) AS max_month,
         min(CASE WHEN s.monthly_change = c.lo THEN s.date END) AS min_month
  FROM changes AS c JOIN s ON s.series_id = c.series_id GROUP BY c.series_id
), revs AS (
  SELECT series_id, avg(abs(revision)) AS mean_abs_revision,
         avg(CASE WHEN level <> 0 THEN abs(revision / level) * 100.0 END) AS mean_pct_revision
  FROM s GROUP BY series_id
)
SELECT r.series_id, c.mean_change, c.median_change, c.pct_positive, e.max_month, e.min_month,
       r.mean_abs_revision, r.mean_pct_revision
FROM revs AS r LEFT JOIN changes AS c ON c.series_id = r.series_id
LEFT JOIN extremes AS e ON e.series_id = r.series_id
