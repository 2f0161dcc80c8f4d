-- Five-digit industry codes with their ancestors and cleaned titles.
WITH clean AS (
  SELECT code,
         CASE WHEN starts_with(industry_title, 'NAICS')
                   AND starts_with(ltrim(substr(industry_title, 6)), code)
              THEN trim(substr(ltrim(substr(industry_title, 6)), length(code) + 1))
              ELSE trim(industry_title) END AS title
  FROM industry_titles
), ranges AS (
  SELECT CAST(g AS VARCHAR) AS code, title
  FROM clean, generate_series(CAST(substr(code, 1, 2) AS INTEGER), CAST(substr(code, 4, 2) AS INTEGER)) t(g)
  WHERE regexp_full_match(code, '[0-9]{2}-[0-9]{2}')
), expanded AS (
  SELECT * FROM clean
  UNION ALL
  SELECT * FROM ranges WHERE code NOT IN (SELECT code FROM clean)
)
SELECT CAST(substr(l.code, 1, 2) AS INTEGER) AS level1_code, a.title AS level1_title,
       CAST(substr(l.code, 1, 3) AS INTEGER) AS level2_code, b.title AS level2_title,
       CAST(substr(l.code, 1, 4) AS INTEGER) AS level3_code, c.title AS level3_title,
       CAST(l.code AS INTEGER) AS level4_code, l.title AS level4_title
FROM expanded l
JOIN expanded a ON a.code = substr(l.code, 1, 2)
JOIN expanded b ON b.code = substr(l.code, 1, 3)
JOIN expanded c ON c.code = substr(l.code, 1, 4)
WHERE regexp_full_match(l.code, '[0-9]{5}')
