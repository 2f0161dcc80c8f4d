-- Share of an area's wages in sector 52, per year and over all years.
SELECT area_fips, year,
       coalesce(sum(CASE WHEN CAST(industry_code AS BIGINT) = 52 THEN total_annual_wages END), 0) AS sector_wages,
       sum(total_annual_wages) AS all_wages,
       CASE WHEN sum(total_annual_wages) <> 0
            THEN coalesce(sum(CASE WHEN CAST(industry_code AS BIGINT) = 52 THEN total_annual_wages END), 0)
                 / sum(total_annual_wages) END AS share
FROM wage_records
WHERE area_fips LIKE 'C%' AND length(industry_code) <= 5 AND NOT contains(industry_code, '-')
  AND regexp_full_match(industry_code, '[0-9]+') AND CAST(industry_code AS BIGINT) <> 10
GROUP BY GROUPING SETS ((area_fips, year), (area_fips))
