-- Slope class of the burden index for areas above 130 by 2014.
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
), early AS (
  SELECT DISTINCT geoid FROM burden WHERE year <= 2014 AND burden_index > 130
), slopes AS (
  SELECT geoid, regr_slope(burden_index, year) AS slope FROM burden GROUP BY geoid
), top AS (
  SELECT DISTINCT geoid FROM burden WHERE year <= 2014
  QUALIFY rank() OVER (ORDER BY burden_index DESC) <= 20
)
SELECT e.geoid, s.slope,
       CASE WHEN s.slope < -1 THEN 'falling_fast' WHEN s.slope < 0 THEN 'falling'
            WHEN s.slope IS NOT NULL THEN 'other' END AS trend,
       t.geoid IS NOT NULL AS early_top
FROM early e JOIN slopes s USING (geoid) LEFT JOIN top t USING (geoid)
