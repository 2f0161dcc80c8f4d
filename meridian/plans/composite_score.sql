-- Composite supply score from rescaled permits per 1,000 and trailing growth ratio.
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
), bounds AS (
  SELECT min(per_1000) AS a0, max(per_1000) AS a1, min(roll) AS b0, max(roll) AS b1 FROM growth
), scaled AS (
  SELECT g.geoid, g.year,
         CASE WHEN g.per_1000 IS NULL THEN NULL WHEN a1 = a0 THEN 50 ELSE 100 * (g.per_1000 - a0) / (a1 - a0) END AS a,
         CASE WHEN g.roll IS NULL THEN NULL WHEN b1 = b0 THEN 50 ELSE 100 * (g.roll - b0) / (b1 - b0) END AS b
  FROM growth g, bounds
), comp AS (
  SELECT *, CASE WHEN a IS NULL AND b IS NULL THEN NULL
                 ELSE (coalesce(0.35 * a, 0) + coalesce(0.65 * b, 0))
                      / ((a IS NOT NULL)::INT + (b IS NOT NULL)::INT) END AS composite
  FROM scaled
)
SELECT geoid, year, a, b, composite, coalesce(composite = (SELECT max(composite) FROM comp), false) AS top FROM comp
