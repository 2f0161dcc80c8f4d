-- People per household, areas labelled metro or micro.
WITH panel AS (
  SELECT geoid, year, min(name) AS name,
         max(CASE WHEN measure = 'population' THEN value END) AS population,
         max(CASE WHEN measure = 'households' THEN value END) AS households,
         max(CASE WHEN measure = 'household_income' THEN value END) AS household_income,
         max(CASE WHEN measure = 'monthly_rent' THEN value END) AS monthly_rent
  FROM area_estimates GROUP BY geoid, year
)
SELECT geoid, year, name, CASE WHEN households <> 0 THEN population / households END AS household_size,
       CASE WHEN contains(name, 'Metro Area') THEN 'metro' WHEN contains(name, 'Micro Area') THEN 'micro'
            ELSE 'other' END AS kind
FROM panel WHERE population IS NOT NULL AND households IS NOT NULL
