-- Equal-weight disadvantage index of districts (ids 100 and up): z-scores of poverty, rent burden
-- and unemployment (sample sd), their mean over the non-null ones, mapped
-- onto 0-100 (a constant maps to 50).
WITH d AS (
  SELECT id, name, poverty, rent_burden, unemployment FROM district_profiles WHERE id >= 100
), z AS (
  SELECT id, name,
         CASE WHEN stddev_samp(poverty) OVER () <> 0
              THEN (poverty - avg(poverty) OVER ()) / stddev_samp(poverty) OVER () END AS zp,
         CASE WHEN stddev_samp(rent_burden) OVER () <> 0
              THEN (rent_burden - avg(rent_burden) OVER ()) / stddev_samp(rent_burden) OVER () END AS zr,
         CASE WHEN stddev_samp(unemployment) OVER () <> 0
              THEN (unemployment - avg(unemployment) OVER ()) / stddev_samp(unemployment) OVER () END AS zu
  FROM d
), r AS (
  SELECT id, name,
         (coalesce(zp, 0) + coalesce(zr, 0) + coalesce(zu, 0))
           / nullif(CAST(zp IS NOT NULL AS INTEGER) + CAST(zr IS NOT NULL AS INTEGER) + CAST(zu IS NOT NULL AS INTEGER), 0) AS raw
  FROM z
)
SELECT id, name, raw,
       CASE WHEN raw IS NULL THEN NULL
            WHEN max(raw) OVER () = min(raw) OVER () THEN 50.0
            ELSE 100.0 * (raw - min(raw) OVER ()) / (max(raw) OVER () - min(raw) OVER ()) END AS index
FROM r
