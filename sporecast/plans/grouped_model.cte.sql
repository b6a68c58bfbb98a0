-- One conditionally smoothed model per group of g_train (grp, label, feature, value),
-- applied to g_test (grp, id, feature, value): g_pred has the rows whose values are all known.
g_class AS (
  SELECT grp, label, count(*) AS n_c FROM g_train WHERE feature = 'odor' GROUP BY grp, label
),
g_cell AS (SELECT grp, label, feature, value, count(*) AS n FROM g_train GROUP BY grp, label, feature, value),
g_domain AS (SELECT DISTINCT grp, feature, value FROM g_cell),
g_grid AS (
  SELECT c.grp, c.label, d.feature, d.value, coalesce(k.n, 0) AS n, c.n_c
  FROM g_class c JOIN g_domain d ON d.grp = c.grp
  LEFT JOIN g_cell k ON k.grp = c.grp AND k.label = c.label AND k.feature = d.feature AND k.value = d.value
),
g_lik AS (
  SELECT grp, label, feature, value,
    CASE WHEN min(n) OVER (PARTITION BY grp, label, feature) = 0
         THEN ln((n + 1)::DOUBLE / (n_c + count(*) OVER (PARTITION BY grp, label, feature))::DOUBLE)
         ELSE ln(n::DOUBLE / n_c::DOUBLE) END AS log_prob
  FROM g_grid
),
g_prior AS (SELECT grp, label, ln(n_c::DOUBLE / sum(n_c) OVER (PARTITION BY grp)) AS log_prior FROM g_class),
g_unseen AS (
  SELECT DISTINCT t.grp, t.id FROM g_test t
  ANTI JOIN g_domain d ON d.grp = t.grp AND d.feature = t.feature AND d.value = t.value
),
g_scores AS (
  SELECT t.grp, t.id, l.label, any_value(p.log_prior) + sum(l.log_prob) AS score
  FROM g_test t
  JOIN g_lik l ON l.grp = t.grp AND l.feature = t.feature AND l.value = t.value
  JOIN g_prior p ON p.grp = l.grp AND p.label = l.label
  ANTI JOIN g_unseen u ON u.grp = t.grp AND u.id = t.id
  GROUP BY t.grp, t.id, l.label
),
g_pred AS (SELECT grp, id, arg_min(label, (-score, label)) AS prediction FROM g_scores GROUP BY grp, id)
