-- Local quadratic smooth of revision against time (x = year + (month - 1) / 12) per series at 80
-- evenly spaced points: the nearest floor(0.2 n) rows (at least one; ties at the radius included),
-- tricube weights, weighted least squares in x - x0 solved in closed form. The series placeholder
-- takes the statement in series_revisions.sql.
WITH s AS ({series}),
rows AS (
  SELECT series_id, year(date) + (month(date) - 1) / 12.0 AS x, revision AS y FROM s WHERE revision IS NOT NULL
), bounds AS (
  SELECT series_id, count(*) AS n, min(x) AS lo, max(x) AS hi FROM rows GROUP BY series_id
), grid AS (
  SELECT series_id, n, CAST(p AS INTEGER) AS point, lo + (hi - lo) * p / 79.0 AS x0
  FROM bounds CROSS JOIN generate_series(0, 79) AS g(p)
), pairs AS (
  SELECT g.series_id, g.point, g.x0, g.n, r.x, r.y, abs(r.x - g.x0) AS dist,
         row_number() OVER (PARTITION BY g.series_id, g.point ORDER BY abs(r.x - g.x0)) AS rn
  FROM grid AS g JOIN rows AS r ON r.series_id = g.series_id
), radius AS (
  SELECT series_id, point, dist AS d FROM pairs WHERE rn = greatest(floor(n * 0.2), 1)
), near AS (
  SELECT p.series_id, p.point, p.x0, p.x - p.x0 AS u, p.y,
         pow(1 - pow(CASE WHEN r.d > 0 THEN p.dist / r.d ELSE 0 END, 3), 3) AS w
  FROM pairs AS p JOIN radius AS r ON r.series_id = p.series_id AND r.point = p.point
  WHERE p.dist <= r.d
), sums AS (
  SELECT series_id, point, x0, sum(w) AS s0, sum(w * u) AS s1, sum(w * u * u) AS s2, sum(w * pow(u, 3)) AS s3,
         sum(w * pow(u, 4)) AS s4, sum(w * y) AS t0, sum(w * u * y) AS t1, sum(w * u * u * y) AS t2
  FROM near GROUP BY series_id, point, x0
), solved AS (
  SELECT series_id, point, x0,
         s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2) AS det,
         t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2) AS num
  FROM sums
)
SELECT series_id, point, x0 AS x, CASE WHEN det <> 0 THEN num / det END AS fit FROM solved
