-- Levels full-joined with revisions per series and month, with monthly and yearly change,
-- revision size and direction, and decade. The levels and revisions placeholders take the
-- statements in payroll_levels.sql and revision_tables.sql.
WITH levels AS ({levels}), revisions AS ({revisions}),
joined AS (
  SELECT coalesce(l.series_id, r.series_id) AS series_id, coalesce(l.date, r.date) AS date,
         l.level, r.original, r.final, r.revision
  FROM levels AS l FULL JOIN revisions AS r ON l.series_id = r.series_id AND l.date = r.date
)
SELECT series_id, date, level, original, final, revision,
       level - lag(level) OVER w AS monthly_change,
       CASE WHEN lag(level, 12) OVER w <> 0 THEN level / lag(level, 12) OVER w - 1 END AS yoy,
       abs(revision) AS rev_abs,
       CASE WHEN revision > 0 THEN 'Upward' WHEN revision < 0 THEN 'Downward' ELSE 'No change' END AS rev_dir,
       CAST(CAST(floor(year(date) / 10) * 10 AS INTEGER) AS VARCHAR) || 's' AS decade
FROM joined
WINDOW w AS (PARTITION BY series_id ORDER BY date)
