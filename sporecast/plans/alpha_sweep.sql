-- with: specimen_model
, alphas AS (SELECT unnest([0.01, 0.1, 0.5, 1.0, 2.0, 5.0]::DOUBLE[]) AS alpha),
lik_a AS (
  SELECT a.alpha, g.poisonous, g.feature, g.value, ln((g.n + a.alpha) / (g.n_c + a.alpha * g.vf)) AS log_prob
  FROM alphas a CROSS JOIN grid2 g
),
scores_a AS (
  SELECT l.alpha, t.specimen_id, l.poisonous, any_value(p.log_prior) + sum(l.log_prob) AS score
  FROM test_long t
  JOIN lik_a l ON l.feature = t.feature AND l.value = t.value
  JOIN priors p ON p.poisonous = l.poisonous
  WHERE t.specimen_id IN (SELECT specimen_id FROM kept)
  GROUP BY l.alpha, t.specimen_id, l.poisonous
),
best_a AS (
  SELECT alpha, specimen_id, poisonous AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY alpha, specimen_id ORDER BY score DESC, poisonous ASC) AS rn FROM scores_a
  ) WHERE rn = 1
),
conf_a AS (
  SELECT b.alpha,
    count(*) FILTER (WHERE b.prediction = 'p' AND k.poisonous = 'p') AS tp,
    count(*) FILTER (WHERE b.prediction = 'p' AND k.poisonous <> 'p') AS fp,
    count(*) FILTER (WHERE b.prediction <> 'p' AND k.poisonous <> 'p') AS tn,
    count(*) FILTER (WHERE b.prediction <> 'p' AND k.poisonous = 'p') AS fn
  FROM best_a b JOIN kept k USING (specimen_id) GROUP BY b.alpha
)
SELECT a.alpha, coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp, coalesce(tn, 0) AS tn, coalesce(fn, 0) AS fn,
  coalesce((tp + tn)::DOUBLE / nullif(tp + fp + tn + fn, 0), 0) AS accuracy
FROM alphas a LEFT JOIN conf_a c USING (alpha)
