-- Supply-growth classes and the top ten areas by h in the upper classes.
WITH panel AS (
  SELECT geoid, year, min(name) AS name,
         max(CASE WHEN measure = 'population' THEN value END) AS population,
         max(CASE WHEN measure = 'households' THEN value END) AS households,
         max(CASE WHEN measure = 'household_income' THEN value END) AS household_income,
         max(CASE WHEN measure = 'monthly_rent' THEN value END) AS monthly_rent
  FROM area_estimates GROUP BY geoid, year
), permits AS (
  SELECT cbsa AS geoid, year, max(new_housing_units_permitted) AS permits FROM housing_permits GROUP BY cbsa, year
), joined AS (
  SELECT p.geoid, p.year, p.population, q.permits FROM panel p JOIN permits q USING (geoid, year)
  QUALIFY count(*) OVER (PARTITION BY p.geoid) >= 5
), g1 AS (
  SELECT *, lag(population, 5) OVER (PARTITION BY geoid ORDER BY year) AS prev FROM joined
), g2 AS (
  SELECT geoid, year, population, permits,
         CASE WHEN prev <> 0 THEN (population - prev) / prev END AS growth,
         CASE WHEN population <> 0 THEN permits / population * 1000 END AS per_1000
  FROM g1
), g3 AS (
  SELECT *, CASE WHEN population <> 0 AND growth <> 0 THEN 100 * (permits / population) / growth END AS housing_growth
  FROM g2
), growth AS (
  SELECT *, CASE WHEN count(housing_growth) OVER w = 3 THEN avg(housing_growth) OVER w END AS roll
  FROM g3 WINDOW w AS (PARTITION BY geoid ORDER BY year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
), trends AS (
  SELECT geoid, regr_slope(housing_growth, year) AS h, 100 * regr_slope(100 * growth, year) AS p
  FROM growth WHERE growth IS NOT NULL AND housing_growth IS NOT NULL
  GROUP BY geoid HAVING count(*) >= 3
), classed AS (
  SELECT *, CASE WHEN h >= 10 AND p > 25 THEN 'strong' WHEN h >= 3 AND h < 10 AND p > 0 THEN 'moderate'
                 ELSE 'low' END AS class
  FROM trends
), ranked AS (
  SELECT geoid, rank() OVER (PARTITION BY class ORDER BY h DESC) AS r FROM classed WHERE class <> 'low'
)
SELECT c.geoid, c.h, c.p, c.class, coalesce(r.r <= 10, false) AS top
FROM classed c LEFT JOIN ranked r USING (geoid)
