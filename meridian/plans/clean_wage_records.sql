-- Metropolitan records with plain industry codes, average wage and area key.
SELECT year, area_fips AS fips, CAST(industry_code AS INTEGER) AS industry, own_code,
       annual_avg_emplvl AS employment, total_annual_wages AS total_wages,
       CASE WHEN annual_avg_emplvl <> 0 THEN total_annual_wages / annual_avg_emplvl END AS avg_wage,
       TRY_CAST(substr(area_fips, 2) || '0' AS BIGINT) AS geoid
FROM wage_records
WHERE area_fips LIKE 'C%' AND length(industry_code) <= 5 AND NOT contains(industry_code, '-')
  AND regexp_full_match(industry_code, '[0-9]+') AND CAST(industry_code AS BIGINT) <> 10
