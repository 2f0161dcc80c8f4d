-- Income per person by first-listed state and year.
WITH panel AS (
  SELECT geoid, year, min(name) AS name,
         max(CASE WHEN measure = 'population' THEN value END) AS population,
         max(CASE WHEN measure = 'households' THEN value END) AS households,
         max(CASE WHEN measure = 'household_income' THEN value END) AS household_income,
         max(CASE WHEN measure = 'monthly_rent' THEN value END) AS monthly_rent
  FROM area_estimates GROUP BY geoid, year
), per AS (
  SELECT regexp_extract(split_part(name, ', ', -1), '^([^- ]*)', 1) AS state, year,
         CASE WHEN sum(population) <> 0 THEN sum(household_income * households) / sum(population) END AS income_per_person
  FROM panel
  WHERE household_income IS NOT NULL AND households IS NOT NULL AND population IS NOT NULL
  GROUP BY ALL
)
SELECT state, year, income_per_person,
       coalesce(income_per_person = max(income_per_person) OVER (PARTITION BY year), false) AS top
FROM per
