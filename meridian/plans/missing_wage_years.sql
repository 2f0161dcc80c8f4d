-- Expected years (2009-2023 without 2020) absent from each metropolitan area.
WITH areas AS (
  SELECT DISTINCT area_fips FROM wage_records WHERE area_fips LIKE 'C%'
), years AS (
  SELECT CAST(range AS INTEGER) AS year FROM range(2009, 2024) WHERE range <> 2020
)
SELECT a.area_fips, y.year FROM areas a CROSS JOIN years y
EXCEPT
SELECT area_fips, year FROM wage_records WHERE area_fips LIKE 'C%'
