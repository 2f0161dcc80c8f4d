-- One graded inspection per site and date in 2021-2025. The first stored row of each
-- (camis, inspection_date) decides, before the grade and year filter; the district is the
-- profile with the lowest zip_rule whose ZIP list holds the inspection's ZIP.
WITH raw AS (
  SELECT row_number() OVER () AS pos, camis, inspection_date, grade, score, zipcode FROM inspections
), firsts AS (
  SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY camis, inspection_date ORDER BY pos) = 1
), kept AS (
  SELECT camis, CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE) AS inspection_date, grade, score,
         CAST(zipcode AS INTEGER) AS zipcode
  FROM firsts
  WHERE grade IN ('A', 'B', 'C')
    AND year(CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE)) BETWEEN 2021 AND 2025
), rules AS (
  SELECT unnest(zip_codes) AS zipcode, zip_rule, id, name, borough, poverty, rent_burden, unemployment
  FROM district_profiles WHERE zip_rule IS NOT NULL
), zip_district AS (
  SELECT * FROM rules QUALIFY row_number() OVER (PARTITION BY zipcode ORDER BY zip_rule) = 1
)
SELECT k.camis, k.inspection_date, k.grade, k.score, k.zipcode, z.name AS district, z.id AS district_id,
       z.borough, z.poverty, z.unemployment, z.rent_burden
FROM kept AS k LEFT JOIN zip_district AS z ON k.zipcode = z.zipcode
