-- Trees per zone and planting year, and each zone's share of unreadable dates among its dated trees.
WITH pairs AS ({pairs}), dates AS (
  SELECT DISTINCT tree_id, trim(planteddate) AS text FROM tree_points
), read AS (
  SELECT tree_id, text <> '' AS dated, CASE
    WHEN regexp_full_match(text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T[0-9:.]+)?') THEN try_strptime(text[1:10], '%Y-%m-%d')
    WHEN regexp_full_match(text, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime(text, '%m/%d/%Y') END AS planted
  FROM dates
), counts AS (
  SELECT coun_dist, CAST(year(planted) AS INTEGER) AS year, count(*) AS trees,
         count(*) FILTER (dated) AS dated, count(*) FILTER (dated AND planted IS NULL) AS unread
  FROM pairs JOIN read USING (tree_id) GROUP BY ALL
)
SELECT coun_dist, year, trees,
       CAST(sum(unread) OVER w AS DOUBLE) / nullif(sum(dated) OVER w, 0) AS unreadable_share
FROM counts WINDOW w AS (PARTITION BY coun_dist)
