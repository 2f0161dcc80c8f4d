-- Job change from 2009 to 2023 per area and sector: overall growth, the sector's trend, and the rest.
WITH sectors AS ({sectors}), local AS (
  SELECT geoid, sector, CAST(coalesce(sum(jobs) FILTER (year = 2009), 0) AS BIGINT) AS jobs_start,
         CAST(coalesce(sum(jobs) FILTER (year = 2023), 0) AS BIGINT) AS jobs_end
  FROM sectors WHERE year IN (2009, 2023) GROUP BY ALL
), growth AS (
  SELECT *, CAST(sum(jobs_end) OVER () AS DOUBLE) / nullif(sum(jobs_start) OVER (), 0) AS g,
         CAST(sum(jobs_end) OVER s AS DOUBLE) / nullif(sum(jobs_start) OVER s, 0) AS own
  FROM local WINDOW s AS (PARTITION BY sector)
)
SELECT geoid, sector, jobs_start, jobs_end, jobs_start * (g - 1) AS overall, jobs_start * (own - g) AS mix, jobs_end - jobs_start * own AS local
FROM growth
