-- with: specimen_model
, months AS (
  SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
),
cl AS (SELECT *, CAST(date_trunc('month', timezone('UTC', observed_at)) AS DATE) AS om FROM clean),
cl_long AS (UNPIVOT (SELECT specimen_id, poisonous, om, cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing, gill_size, gill_color, stalk_shape, stalk_surface_above_ring, stalk_color_above_ring, veil_color, ring_number, ring_type, spore_print_color, population, habitat FROM cl) ON cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing, gill_size, gill_color, stalk_shape, stalk_surface_above_ring, stalk_color_above_ring, veil_color, ring_number, ring_type, spore_print_color, population, habitat INTO NAME feature VALUE value),
m_class AS (SELECT m.month, c.poisonous, count(*) AS n_c FROM months m JOIN cl c ON c.om < m.month GROUP BY m.month, c.poisonous),
m_cell AS (
  SELECT m.month, t.poisonous, t.feature, t.value, count(*) AS n
  FROM months m JOIN cl_long t ON t.om < m.month GROUP BY m.month, t.poisonous, t.feature, t.value
),
m_dom AS (SELECT DISTINCT month, feature, value FROM m_cell),
m_grid AS (
  SELECT c.month, c.poisonous, d.feature, d.value, coalesce(k.n, 0) AS n, c.n_c
  FROM m_class c JOIN m_dom d ON d.month = c.month
  LEFT JOIN m_cell k ON k.month = c.month AND k.poisonous = c.poisonous AND k.feature = d.feature AND k.value = d.value
),
m_lik AS (
  SELECT month, poisonous, feature, value,
    CASE WHEN min(n) OVER (PARTITION BY month, poisonous, feature) = 0
         THEN ln((n + 1)::DOUBLE / (n_c + count(*) OVER (PARTITION BY month, poisonous, feature))::DOUBLE)
         ELSE ln(n::DOUBLE / n_c::DOUBLE) END AS log_prob
  FROM m_grid
),
m_prior AS (SELECT month, poisonous, ln(n_c::DOUBLE / sum(n_c) OVER (PARTITION BY month)) AS log_prior FROM m_class),
m_test_long AS (SELECT specimen_id, om AS month, feature, value FROM cl_long WHERE om IN (SELECT month FROM months)),
m_unseen AS (
  SELECT DISTINCT t.specimen_id FROM m_test_long t
  ANTI JOIN m_dom d ON d.month = t.month AND d.feature = t.feature AND d.value = t.value
),
m_scores AS (
  SELECT t.specimen_id, l.poisonous, any_value(p.log_prior) + sum(l.log_prob) AS score
  FROM m_test_long t
  JOIN m_lik l ON l.month = t.month AND l.feature = t.feature AND l.value = t.value
  JOIN m_prior p ON p.month = l.month AND p.poisonous = l.poisonous
  WHERE t.specimen_id NOT IN (SELECT specimen_id FROM m_unseen)
  GROUP BY t.specimen_id, l.poisonous
),
m_pred AS (
  SELECT specimen_id, poisonous AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY specimen_id ORDER BY score DESC, poisonous ASC) AS rn FROM m_scores
  ) WHERE rn = 1
),
m_test AS (
  SELECT c.om AS month, count(*) AS test_rows, count(p.prediction) AS kept_test_rows,
         count(*) FILTER (WHERE p.prediction = c.poisonous) AS correct
  FROM cl c LEFT JOIN m_pred p USING (specimen_id) WHERE c.om IN (SELECT month FROM months) GROUP BY c.om
),
m_train AS (SELECT month, sum(n_c) AS train_rows FROM m_class GROUP BY month)
SELECT m.month, coalesce(tr.train_rows, 0)::BIGINT AS train_rows, coalesce(te.test_rows, 0) AS test_rows,
  coalesce(te.kept_test_rows, 0) AS kept_test_rows,
  coalesce(te.correct::DOUBLE / nullif(te.kept_test_rows, 0), 0) AS accuracy
FROM months m LEFT JOIN m_train tr USING (month) LEFT JOIN m_test te USING (month)
