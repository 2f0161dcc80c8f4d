-- First (column 3) and final (column 5) estimates of the monthly change from rows 4 to 15 of
-- each yearly table (id 1979 to 2025) of every page; footnotes removed, revision = final - original.
WITH tables AS (
  SELECT series_id,
         unnest(regexp_extract_all(html, '(?is)<table\b[^>]*\bid\s*=\s*"([^"]*)"[^>]*>(.*?)</table>', 1)) AS table_id,
         unnest(regexp_extract_all(html, '(?is)<table\b[^>]*\bid\s*=\s*"([^"]*)"[^>]*>(.*?)</table>', 2)) AS body
  FROM revision_pages
), kept AS (
  SELECT series_id, CAST(table_id AS INTEGER) AS y, regexp_extract_all(body, '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS trs
  FROM tables
  WHERE regexp_full_match(table_id, '[0-9]{4}') AND CAST(table_id AS INTEGER) BETWEEN 1979 AND 2025
), numbered AS (
  SELECT series_id, y, unnest(trs) AS tr, unnest(generate_series(1, len(trs))) AS row_no FROM kept
), cells AS (
  SELECT series_id, y,
         list_transform(regexp_extract_all(tr, '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]>', 1),
           lambda c: trim(replace(replace(replace(replace(replace(replace(
                  regexp_replace(c, '(?s)<[^>]*>', '', 'g'),
                  '&nbsp;', ' '), '&amp;', '&'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''))) AS cells
  FROM numbered
  WHERE row_no BETWEEN 4 AND 15
), parsed AS (
  SELECT series_id,
         make_date(y, nullif(list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                                           lower(left(cells[1], 3))), 0), 1) AS date,
         TRY_CAST(regexp_replace(regexp_replace(cells[3], '\(\d+\)\s*$', ''), '[^0-9-]', '', 'g') AS DOUBLE) AS original,
         TRY_CAST(regexp_replace(regexp_replace(cells[5], '\(\d+\)\s*$', ''), '[^0-9-]', '', 'g') AS DOUBLE) AS final
  FROM cells
)
SELECT series_id, date, original, final, final - original AS revision
FROM parsed
WHERE date IS NOT NULL
