-- The latest grade of each site, the worst one if a date has several, and its latest inspection.
WITH dated AS (
  SELECT camis, grade, nullif(CAST(try_strptime(inspection_date, '%m/%d/%Y') AS DATE), DATE '1900-01-01') AS date FROM inspections
), graded AS (
  SELECT * FROM dated WHERE grade IN ('A', 'B', 'C') AND date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY camis ORDER BY date DESC, grade DESC) = 1
), latest AS (
  SELECT camis, max(date) AS last_inspection FROM dated GROUP BY camis
)
SELECT camis, grade, date AS graded_on, last_inspection FROM latest LEFT JOIN graded USING (camis)
