-- Areas with the most jobs per industry and year, and the years they led.
WITH jobs AS (
  SELECT CAST(industry_code AS INTEGER) AS industry, year, area_fips, sum(annual_avg_emplvl) AS jobs
  FROM wage_records
  WHERE area_fips LIKE 'C%' AND length(industry_code) <= 5 AND NOT contains(industry_code, '-')
  AND regexp_full_match(industry_code, '[0-9]+') AND CAST(industry_code AS BIGINT) <> 10
  GROUP BY ALL
), leaders AS (
  SELECT * FROM jobs QUALIFY jobs = max(jobs) OVER (PARTITION BY industry, year)
)
SELECT industry, area_fips, count(*) AS years_led, list(year ORDER BY year) AS years
FROM leaders GROUP BY industry, area_fips
