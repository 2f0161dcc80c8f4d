-- Null and null-token counts per column of the raw inspections; tokens are text that, trimmed,
-- is N/A, NA, n/a or empty. after_cleaning counts both.
WITH c AS (
SELECT 'camis' AS column_name, count(*) AS rows, count(*) - count(camis) AS nulls,
       CAST(0 AS BIGINT) AS tokens FROM inspections
UNION ALL
SELECT 'dba' AS column_name, count(*) AS rows, count(*) - count(dba) AS nulls,
       CAST(count_if(regexp_replace(dba, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IN ('N/A', 'NA', 'n/a', '')) AS BIGINT) AS tokens FROM inspections
UNION ALL
SELECT 'boro' AS column_name, count(*) AS rows, count(*) - count(boro) AS nulls,
       CAST(count_if(regexp_replace(boro, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IN ('N/A', 'NA', 'n/a', '')) AS BIGINT) AS tokens FROM inspections
UNION ALL
SELECT 'zipcode' AS column_name, count(*) AS rows, count(*) - count(zipcode) AS nulls,
       CAST(0 AS BIGINT) AS tokens FROM inspections
UNION ALL
SELECT 'inspection_date' AS column_name, count(*) AS rows, count(*) - count(inspection_date) AS nulls,
       CAST(count_if(regexp_replace(inspection_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IN ('N/A', 'NA', 'n/a', '')) AS BIGINT) AS tokens FROM inspections
UNION ALL
SELECT 'critical_flag' AS column_name, count(*) AS rows, count(*) - count(critical_flag) AS nulls,
       CAST(count_if(regexp_replace(critical_flag, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IN ('N/A', 'NA', 'n/a', '')) AS BIGINT) AS tokens FROM inspections
UNION ALL
SELECT 'grade' AS column_name, count(*) AS rows, count(*) - count(grade) AS nulls,
       CAST(count_if(regexp_replace(grade, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IN ('N/A', 'NA', 'n/a', '')) AS BIGINT) AS tokens FROM inspections
UNION ALL
SELECT 'grade_date' AS column_name, count(*) AS rows, count(*) - count(grade_date) AS nulls,
       CAST(count_if(regexp_replace(grade_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IN ('N/A', 'NA', 'n/a', '')) AS BIGINT) AS tokens FROM inspections
UNION ALL
SELECT 'score' AS column_name, count(*) AS rows, count(*) - count(score) AS nulls,
       CAST(0 AS BIGINT) AS tokens FROM inspections
UNION ALL
SELECT 'violation_code' AS column_name, count(*) AS rows, count(*) - count(violation_code) AS nulls,
       CAST(count_if(regexp_replace(violation_code, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IN ('N/A', 'NA', 'n/a', '')) AS BIGINT) AS tokens FROM inspections
UNION ALL
SELECT 'record_date' AS column_name, count(*) AS rows, count(*) - count(record_date) AS nulls,
       CAST(count_if(regexp_replace(record_date, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') IN ('N/A', 'NA', 'n/a', '')) AS BIGINT) AS tokens FROM inspections
)
SELECT column_name, rows, nulls, tokens, nulls + tokens AS after_cleaning FROM c
