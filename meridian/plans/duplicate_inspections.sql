-- Raw inspection rows whose site and date occur on more than one row.
SELECT camis, inspection_date, violation_code, grade, score,
       count(*) OVER (PARTITION BY camis, inspection_date) AS dupe_count
FROM inspections
QUALIFY count(*) OVER (PARTITION BY camis, inspection_date) > 1
