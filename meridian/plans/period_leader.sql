-- Area(s) with the most permits in 2010-2019, under their most common name.
WITH totals AS (
  SELECT cbsa, CAST(coalesce(sum(new_housing_units_permitted), 0) AS BIGINT) AS total_permits
  FROM (SELECT DISTINCT * FROM housing_permits) WHERE year BETWEEN 2010 AND 2019 GROUP BY cbsa
), names AS (
  SELECT geoid, name, count(*) AS n FROM area_estimates GROUP BY geoid, name
), common AS (
  SELECT geoid, name FROM names
  QUALIFY row_number() OVER (PARTITION BY geoid ORDER BY n DESC, name) = 1
)
SELECT t.cbsa, c.name, t.total_permits
FROM totals t LEFT JOIN common c ON c.geoid = t.cbsa
WHERE t.total_permits = (SELECT max(total_permits) FROM totals)
