-- Sector 62 jobs against all jobs per area and year; ratio of the peaks.
WITH per AS (
  SELECT area_fips, year,
         CAST(coalesce(sum(CASE WHEN CAST(industry_code AS BIGINT) = 62 THEN annual_avg_emplvl END), 0) AS BIGINT) AS sector_jobs,
         CAST(sum(annual_avg_emplvl) AS BIGINT) AS total_jobs
  FROM wage_records
  WHERE area_fips LIKE 'C%' AND length(industry_code) <= 5 AND NOT contains(industry_code, '-')
  AND regexp_full_match(industry_code, '[0-9]+') AND CAST(industry_code AS BIGINT) <> 10
  GROUP BY area_fips, year
)
SELECT area_fips, year, sector_jobs, total_jobs,
       CASE WHEN max(total_jobs) OVER (PARTITION BY area_fips) <> 0
            THEN max(sector_jobs) OVER (PARTITION BY area_fips) / max(total_jobs) OVER (PARTITION BY area_fips) END
         AS peak_ratio
FROM per
