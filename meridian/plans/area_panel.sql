-- Survey measures side by side per area and year, with permits joined.
WITH panel AS (
  SELECT geoid, year, min(name) AS name,
         max(CASE WHEN measure = 'population' THEN value END) AS population,
         max(CASE WHEN measure = 'households' THEN value END) AS households,
         max(CASE WHEN measure = 'household_income' THEN value END) AS household_income,
         max(CASE WHEN measure = 'monthly_rent' THEN value END) AS monthly_rent
  FROM area_estimates GROUP BY geoid, year
)
SELECT p.geoid, p.year, p.name, p.population, p.households, p.household_income, p.monthly_rent, q.permits
FROM panel p LEFT JOIN (
  SELECT cbsa, year, max(new_housing_units_permitted) AS permits FROM housing_permits GROUP BY cbsa, year
) q ON q.cbsa = p.geoid AND q.year = p.year
