-- Areas whose first-year name differs from their last-year name.
WITH panel AS (
  SELECT geoid, year, min(name) AS name,
         max(CASE WHEN measure = 'population' THEN value END) AS population,
         max(CASE WHEN measure = 'households' THEN value END) AS households,
         max(CASE WHEN measure = 'household_income' THEN value END) AS household_income,
         max(CASE WHEN measure = 'monthly_rent' THEN value END) AS monthly_rent
  FROM area_estimates GROUP BY geoid, year
), ends AS (
  SELECT geoid, min(year) AS first_year, arg_min(name, year) AS first_name,
         max(year) AS last_year, arg_max(name, year) AS last_name
  FROM panel GROUP BY geoid
)
SELECT * FROM ends WHERE first_name IS DISTINCT FROM last_name
