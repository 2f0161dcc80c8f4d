-- Pearson correlation of every pair of district measures (share of grade A, mean score, poverty,
-- rent burden, unemployment) over districts where both exist; null under 2 districts or for a
-- constant measure. The shares placeholder takes the statement in grade_shares.sql.
WITH shares AS ({shares}),
pairs AS (
  SELECT 'share_a' AS left_measure, 'mean_score' AS right_measure, share_a AS a, mean_score AS b FROM shares
  UNION ALL SELECT 'share_a', 'poverty', share_a, poverty FROM shares
  UNION ALL SELECT 'share_a', 'rent_burden', share_a, rent_burden FROM shares
  UNION ALL SELECT 'share_a', 'unemployment', share_a, unemployment FROM shares
  UNION ALL SELECT 'mean_score', 'poverty', mean_score, poverty FROM shares
  UNION ALL SELECT 'mean_score', 'rent_burden', mean_score, rent_burden FROM shares
  UNION ALL SELECT 'mean_score', 'unemployment', mean_score, unemployment FROM shares
  UNION ALL SELECT 'poverty', 'rent_burden', poverty, rent_burden FROM shares
  UNION ALL SELECT 'poverty', 'unemployment', poverty, unemployment FROM shares
  UNION ALL SELECT 'rent_burden', 'unemployment', rent_burden, unemployment FROM shares
), m AS (
  SELECT left_measure, right_measure, count(*) AS n, regr_sxx(a, b) AS sxx, regr_syy(a, b) AS syy,
         regr_sxy(a, b) AS sxy
  FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY left_measure, right_measure
), all_pairs AS (
  SELECT DISTINCT left_measure, right_measure FROM pairs
)
SELECT p.left_measure, p.right_measure, coalesce(m.n, 0) AS n,
       CASE WHEN m.n >= 2 AND m.sxx * m.syy > 0 THEN m.sxy / sqrt(m.sxx * m.syy) END AS r
FROM all_pairs AS p LEFT JOIN m ON p.left_measure = m.left_measure AND p.right_measure = m.right_measure
