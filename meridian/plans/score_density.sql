-- Gaussian kernel density of clean inspection scores per grade (grades with 2 or more scores) on
-- 512 evenly spaced points from the smallest to the largest score. Bandwidth 0.9 min(sd, IQR/1.34)
-- n^-0.2 with the sample sd and interpolated quartiles (the sd alone when that minimum is 0). The
-- clean placeholder takes the statement in clean_inspections.sql.
WITH clean AS ({clean}),
scores AS (SELECT grade, score FROM clean WHERE score IS NOT NULL),
stats AS (
  SELECT grade, count(*) AS n, stddev_samp(score) AS sd, quantile_cont(score, 0.25) AS q1,
         quantile_cont(score, 0.75) AS q3, min(score) AS lo, max(score) AS hi
  FROM scores GROUP BY grade HAVING count(*) >= 2
), bw AS (
  SELECT grade, n, lo, hi,
         0.9 * CASE WHEN least(sd, (q3 - q1) / 1.34) = 0 THEN sd ELSE least(sd, (q3 - q1) / 1.34) END
             * pow(n, -0.2) AS bandwidth
  FROM stats
), grid AS (
  SELECT grade, n, bandwidth, CAST(p AS INTEGER) AS point, lo + (hi - lo) * p / 511.0 AS x
  FROM bw, generate_series(0, 511) AS g(p)
)
SELECT g.grade, g.point, g.x,
       CASE WHEN g.n * g.bandwidth <> 0
            THEN sum(exp(-0.5 * pow((g.x - s.score) / g.bandwidth, 2)) / sqrt(2 * pi())) / (g.n * g.bandwidth) END AS density,
       g.bandwidth
FROM grid AS g JOIN scores AS s ON s.grade = g.grade
GROUP BY g.grade, g.point, g.x, g.n, g.bandwidth
