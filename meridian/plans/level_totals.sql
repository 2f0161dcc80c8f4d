-- Jobs and wages per area, year and level of the industry hierarchy; ranges of sectors are level 2.
SELECT area_fips, year, CAST(CASE WHEN industry_code LIKE '%-%' THEN 2 ELSE length(industry_code) END AS INTEGER) AS level,
       CAST(sum(annual_avg_emplvl) AS BIGINT) AS jobs, sum(total_annual_wages) AS wages
FROM wage_records
WHERE area_fips LIKE 'C%' AND regexp_full_match(industry_code, '[0-9]{2,5}|[0-9]{2}-[0-9]{2}') AND industry_code NOT LIKE '10%'
GROUP BY ALL
