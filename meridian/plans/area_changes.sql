-- First and last value of each measure of an area, with the change between them and their texts.
WITH panel AS (
  SELECT geoid, year, measure, max(value) AS value FROM area_estimates WHERE value IS NOT NULL GROUP BY ALL
), names AS (
  SELECT geoid, max_by(name, year) AS name FROM (SELECT geoid, year, min(name) AS name FROM area_estimates GROUP BY ALL) GROUP BY ALL
), ends AS (
  SELECT geoid, measure, min(year) AS from_year, max(year) AS to_year, min_by(value, year) AS from_value, max_by(value, year) AS to_value
  FROM panel WHERE measure IN ('population', 'households', 'household_income', 'monthly_rent') GROUP BY ALL
), changes AS (
  SELECT *, to_value - from_value AS change, (to_value - from_value) / nullif(from_value, 0) AS growth,
         measure IN ('household_income', 'monthly_rent') AS money
  FROM ends
)
SELECT geoid, name, measure, from_year, to_year, from_value, to_value, change, growth,
       CASE WHEN money THEN '$' ELSE '' END || format('{:,.0f}', from_value) AS from_text,
       CASE WHEN money THEN '$' ELSE '' END || format('{:,.0f}', to_value) AS to_text,
       CASE WHEN money AND change < 0 THEN '-$' || format('{:,.0f}', -change) WHEN money THEN '$' || format('{:,.0f}', change)
            ELSE format('{:,.0f}', change) END AS change_text,
       format('{:,.1f}%', growth * 100) AS growth_text
FROM changes JOIN names USING (geoid)
