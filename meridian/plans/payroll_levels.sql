-- Monthly payroll levels from the wide yearly tables: year rows only, repeated rows once,
-- level from the digits of the month text, preliminary when the text carries (P).
WITH year_rows AS (
  SELECT DISTINCT * FROM payroll_levels WHERE regexp_full_match(year, '[0-9]{4}')
), long AS (
  SELECT series_id, CAST(year AS INTEGER) AS y, t.m, t.txt
  FROM year_rows
  CROSS JOIN LATERAL (VALUES (1, jan), (2, feb), (3, mar), (4, apr), (5, may), (6, jun),
                             (7, jul), (8, aug), (9, sep), (10, oct), (11, nov), (12, "dec")) AS t(m, txt)
)
SELECT series_id, make_date(y, m, 1) AS date,
       CAST(nullif(regexp_replace(txt, '[^0-9]', '', 'g'), '') AS DOUBLE) AS level,
       coalesce(contains(txt, '(P)'), false) AS preliminary
FROM long
