-- Rent burden indexed to the pooled median; extremes and volatile areas.
WITH panel AS (
  SELECT geoid, year, min(name) AS name,
         max(CASE WHEN measure = 'population' THEN value END) AS population,
         max(CASE WHEN measure = 'households' THEN value END) AS households,
         max(CASE WHEN measure = 'household_income' THEN value END) AS household_income,
         max(CASE WHEN measure = 'monthly_rent' THEN value END) AS monthly_rent
  FROM area_estimates GROUP BY geoid, year
), b0 AS (
  SELECT geoid, year, monthly_rent / household_income AS burden FROM panel
  WHERE household_income IS NOT NULL AND monthly_rent IS NOT NULL AND household_income <> 0
), burden AS (
  SELECT geoid, year, burden, 100 * burden / (SELECT median(burden) FROM b0) AS burden_index FROM b0
)
SELECT geoid, year, burden, burden_index,
       CASE WHEN burden_index = (SELECT max(burden_index) FROM burden) THEN 'max'
            WHEN burden_index = (SELECT min(burden_index) FROM burden) THEN 'min' END AS extreme,
       max(burden_index) OVER (PARTITION BY geoid) - min(burden_index) OVER (PARTITION BY geoid) > 70 AS volatile
FROM burden
