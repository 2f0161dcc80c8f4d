-- The ten largest revisions of each series by size, ties at the cut kept, with their sign.
-- The series placeholder takes the statement in series_revisions.sql.
WITH s AS ({series}),
ranked AS (
  SELECT series_id, date, original, final, revision,
         rank() OVER (PARTITION BY series_id ORDER BY abs(revision) DESC) AS r
  FROM s WHERE revision IS NOT NULL
)
SELECT series_id, date, original, final, revision FROM ranked WHERE r <= 10
