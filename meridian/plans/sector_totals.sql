-- Jobs and wages per area, year and two-digit sector or range of sectors.
SELECT CAST(area_fips[2:] || '0' AS BIGINT) AS geoid, year, industry_code AS sector,
       CAST(sum(annual_avg_emplvl) AS BIGINT) AS jobs, sum(total_annual_wages) AS wages
FROM wage_records
WHERE regexp_full_match(area_fips, 'C[0-9]+') AND regexp_full_match(industry_code, '[0-9]{{2}}|[0-9]{{2}}-[0-9]{{2}}') AND industry_code <> '10'
GROUP BY ALL
