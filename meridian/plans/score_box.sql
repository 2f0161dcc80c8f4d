-- Box-plot numbers of clean inspection scores per grade: interpolated quartiles, whiskers at the
-- most extreme scores within 1.5 IQR of the quartiles, and the count outside the whiskers. The
-- clean placeholder takes the statement in clean_inspections.sql.
WITH clean AS ({clean}),
scores AS (SELECT grade, score FROM clean WHERE score IS NOT NULL),
q AS (
  SELECT grade, count(*) AS n, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median,
         quantile_cont(score, 0.75) AS q3
  FROM scores GROUP BY grade
), w AS (
  SELECT q.grade, min(CASE WHEN s.score >= q.q1 - 1.5 * (q.q3 - q.q1) THEN s.score END) AS whisker_low,
         max(CASE WHEN s.score <= q.q3 + 1.5 * (q.q3 - q.q1) THEN s.score END) AS whisker_high
  FROM scores AS s JOIN q ON s.grade = q.grade GROUP BY q.grade
)
SELECT q.grade, q.n, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high,
       (SELECT count(*) FROM scores AS s WHERE s.grade = q.grade
          AND (s.score < w.whisker_low OR s.score > w.whisker_high)) AS outliers
FROM q JOIN w ON q.grade = w.grade
