-- Jobs and wages per area and two-digit sector, with area and grand totals.
SELECT CASE GROUPING(area_fips, industry_code) WHEN 0 THEN 'detail' WHEN 1 THEN 'area_total'
            ELSE 'grand_total' END AS level,
       area_fips, industry_code,
       CAST(sum(annual_avg_emplvl) AS BIGINT) AS jobs, sum(total_annual_wages) AS wages
FROM wage_records
WHERE area_fips LIKE 'C%' AND length(industry_code) = 2 AND industry_code <> '10'
GROUP BY ROLLUP (area_fips, industry_code)
