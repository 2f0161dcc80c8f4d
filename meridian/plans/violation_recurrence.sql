-- Citations per violation code, and how many sites are cited for it again at their next inspection.
WITH dated AS (
  SELECT camis, CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE) AS date, violation_code, critical_flag
  FROM inspections WHERE try_strptime(inspection_date, '%m/%d/%Y') <> DATE '1900-01-01'
), visits AS (
  SELECT camis, date, lead(date) OVER w AS next, lag(date) OVER w IS NOT NULL AS later
  FROM (SELECT DISTINCT camis, date FROM dated) WINDOW w AS (PARTITION BY camis ORDER BY date)
), cited AS (
  SELECT camis, date, violation_code, bool_or(critical_flag = 'Critical') AS critical
  FROM dated WHERE violation_code IS NOT NULL GROUP BY ALL
)
SELECT c.violation_code, count(*) AS citations, avg(CAST(c.critical AS DOUBLE)) AS critical_share,
       count(v.next) AS followed, count(n.camis) AS repeats,
       CAST(count(n.camis) AS DOUBLE) / nullif(count(v.next), 0) AS repeat_share,
       CAST(count(*) FILTER (v.later) AS DOUBLE) / nullif((SELECT count(*) FROM visits WHERE later), 0) AS base_share
FROM cited AS c JOIN visits AS v USING (camis, date)
LEFT JOIN cited AS n ON n.camis = c.camis AND n.date = v.next AND n.violation_code = c.violation_code
GROUP BY c.violation_code
