-- Per district: graded inspections, count and share of each grade, mean score and the district's
-- indicators. The clean placeholder takes the statement in clean_inspections.sql.
WITH clean AS ({clean})
SELECT district_id, min(district) AS district, count(*) AS inspections,
       CAST(count_if(grade = 'A') AS BIGINT) AS count_a, CAST(count_if(grade = 'B') AS BIGINT) AS count_b,
       CAST(count_if(grade = 'C') AS BIGINT) AS count_c,
       count_if(grade = 'A') / count(*) AS share_a, count_if(grade = 'B') / count(*) AS share_b,
       count_if(grade = 'C') / count(*) AS share_c, avg(score) AS mean_score,
       min(poverty) AS poverty, min(rent_burden) AS rent_burden, min(unemployment) AS unemployment
FROM clean WHERE district_id IS NOT NULL GROUP BY district_id
