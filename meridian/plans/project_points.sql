-- Points (id, x = longitude, y = latitude in degrees) projected to EPSG:2263 (Lambert conformal
-- conic on GRS80, standard parallels 40 deg 40 min and 41 deg 02 min N, origin 40 deg 10 min N
-- 74 deg W, false easting 300,000 m, US survey feet). The points placeholder takes the statement
-- that yields the points.
WITH pts AS ({points}),
k AS (
  SELECT 6378137.0 AS a, sqrt(2.0 / 298.257222101 - pow(1.0 / 298.257222101, 2)) AS e,
         radians(40.0 + 40.0 / 60.0) AS p1, radians(41.0 + 2.0 / 60.0) AS p2, radians(40.0 + 10.0 / 60.0) AS p0,
         radians(-74.0) AS lon0, 300000.0 AS fe, 0.0 AS fn, 1200.0 / 3937.0 AS ft
), mt AS (
  SELECT *, cos(p1) / sqrt(1 - pow(e * sin(p1), 2)) AS m1, cos(p2) / sqrt(1 - pow(e * sin(p2), 2)) AS m2,
         tan(pi() / 4 - p1 / 2) / pow((1 - e * sin(p1)) / (1 + e * sin(p1)), e / 2) AS t1,
         tan(pi() / 4 - p2 / 2) / pow((1 - e * sin(p2)) / (1 + e * sin(p2)), e / 2) AS t2,
         tan(pi() / 4 - p0 / 2) / pow((1 - e * sin(p0)) / (1 + e * sin(p0)), e / 2) AS t0
  FROM k
), cone AS (
  SELECT *, (ln(m1) - ln(m2)) / (ln(t1) - ln(t2)) AS n FROM mt
), scale AS (
  SELECT *, m1 / (n * pow(t1, n)) AS big_f FROM cone
), origin AS (
  SELECT *, a * big_f * pow(t0, n) AS rho0 FROM scale
), polar AS (
  SELECT t.id, o.fe, o.fn, o.ft, o.rho0,
         o.a * o.big_f * pow(tan(pi() / 4 - radians(t.y) / 2)
           / pow((1 - o.e * sin(radians(t.y))) / (1 + o.e * sin(radians(t.y))), o.e / 2), o.n) AS rho,
         o.n * (radians(t.x) - o.lon0) AS theta
  FROM pts AS t CROSS JOIN origin AS o
)
SELECT id, (fe + rho * sin(theta)) / ft AS x_ft, (fn + rho0 - rho * cos(theta)) / ft AS y_ft FROM polar
