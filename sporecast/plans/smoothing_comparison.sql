-- with: specimen_model
, lik_forced AS (
  SELECT poisonous, feature, value, ln((n + 1)::DOUBLE / (n_c + vf)::DOUBLE) AS log_prob FROM grid2
),
scores_forced AS (
  SELECT t.specimen_id, l.poisonous, any_value(p.log_prior) + sum(l.log_prob) AS score
  FROM test_long t
  JOIN lik_forced l ON l.feature = t.feature AND l.value = t.value
  JOIN priors p ON p.poisonous = l.poisonous
  WHERE t.specimen_id IN (SELECT specimen_id FROM kept)
  GROUP BY t.specimen_id, l.poisonous
),
both_modes AS (
  SELECT 'conditional' AS mode, specimen_id, score, poisonous FROM scores
  UNION ALL SELECT 'forced' AS mode, specimen_id, score, poisonous FROM scores_forced
),
best AS (
  SELECT mode, specimen_id, poisonous AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY mode, specimen_id ORDER BY score DESC, poisonous ASC) AS rn FROM both_modes
  ) WHERE rn = 1
)
SELECT b.mode, count(*) AS kept_test_rows,
  coalesce((count(*) FILTER (WHERE b.prediction = k.poisonous))::DOUBLE / nullif(count(*), 0), 0) AS accuracy
FROM best b JOIN kept k USING (specimen_id) GROUP BY b.mode
