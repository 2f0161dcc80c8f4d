-- A typical rent against the average pay of each sector, ranked within area and year.
WITH sectors AS ({sectors}), rents AS (
  SELECT geoid, year, max(value) AS monthly_rent FROM area_estimates WHERE measure = 'monthly_rent' GROUP BY ALL
), rows AS (
  SELECT geoid, year, sector, jobs, wages / jobs AS avg_wage, monthly_rent, monthly_rent / (wages / jobs) AS burden
  FROM sectors JOIN rents USING (geoid, year) WHERE jobs > 0 AND wages > 0 AND monthly_rent IS NOT NULL
)
SELECT *, CAST(rank() OVER (PARTITION BY geoid, year ORDER BY burden DESC) AS INTEGER) AS burden_rank FROM rows
