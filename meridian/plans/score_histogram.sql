-- Histogram of clean inspection scores in right-closed bins of width 2 centred on multiples of
-- the width, with the interpolated median of all scores on every row. The clean placeholder takes
-- the statement in clean_inspections.sql.
WITH clean AS ({clean}),
scores AS (SELECT score FROM clean WHERE score IS NOT NULL)
SELECT CAST(ceil(score / 2.0 - 0.5) * 2.0 AS DOUBLE) AS center, count(*) AS count,
       (SELECT quantile_cont(score, 0.5) FROM scores) AS median
FROM scores GROUP BY ceil(score / 2.0 - 0.5)
