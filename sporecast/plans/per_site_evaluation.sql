-- with: specimen_model
, s_class AS (SELECT site_id, poisonous, count(*) AS n_c FROM train GROUP BY site_id, poisonous),
s_tl AS (UNPIVOT (SELECT specimen_id, site_id, poisonous, cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing, gill_size, gill_color, stalk_shape, stalk_surface_above_ring, stalk_color_above_ring, veil_color, ring_number, ring_type, spore_print_color, population, habitat FROM train) ON cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing, gill_size, gill_color, stalk_shape, stalk_surface_above_ring, stalk_color_above_ring, veil_color, ring_number, ring_type, spore_print_color, population, habitat INTO NAME feature VALUE value),
s_dom AS (SELECT DISTINCT site_id, feature, value FROM s_tl),
s_cell AS (SELECT site_id, poisonous, feature, value, count(*) AS n FROM s_tl GROUP BY ALL),
s_grid AS (
  SELECT c.site_id, c.poisonous, d.feature, d.value, coalesce(k.n, 0) AS n, c.n_c
  FROM s_class c JOIN s_dom d ON d.site_id = c.site_id
  LEFT JOIN s_cell k ON k.site_id = c.site_id AND k.poisonous = c.poisonous AND k.feature = d.feature AND k.value = d.value
),
s_lik AS (
  SELECT site_id, poisonous, feature, value,
    CASE WHEN min(n) OVER (PARTITION BY site_id, poisonous, feature) = 0
         THEN ln((n + 1)::DOUBLE / (n_c + count(*) OVER (PARTITION BY site_id, poisonous, feature))::DOUBLE)
         ELSE ln(n::DOUBLE / n_c::DOUBLE) END AS log_prob
  FROM s_grid
),
s_prior AS (SELECT site_id, poisonous, ln(n_c::DOUBLE / sum(n_c) OVER (PARTITION BY site_id)) AS log_prior FROM s_class),
s_test_long AS (UNPIVOT (SELECT specimen_id, site_id, cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing, gill_size, gill_color, stalk_shape, stalk_surface_above_ring, stalk_color_above_ring, veil_color, ring_number, ring_type, spore_print_color, population, habitat FROM test) ON cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing, gill_size, gill_color, stalk_shape, stalk_surface_above_ring, stalk_color_above_ring, veil_color, ring_number, ring_type, spore_print_color, population, habitat INTO NAME feature VALUE value),
s_unseen AS (SELECT DISTINCT t.specimen_id FROM s_test_long t ANTI JOIN s_dom d ON d.site_id = t.site_id AND d.feature = t.feature AND d.value = t.value),
s_kept AS (SELECT * FROM test WHERE specimen_id NOT IN (SELECT specimen_id FROM s_unseen)),
s_scores AS (
  SELECT t.specimen_id, l.poisonous, any_value(p.log_prior) + sum(l.log_prob) AS score
  FROM s_test_long t
  JOIN s_lik l ON l.site_id = t.site_id AND l.feature = t.feature AND l.value = t.value
  JOIN s_prior p ON p.site_id = l.site_id AND p.poisonous = l.poisonous
  WHERE t.specimen_id IN (SELECT specimen_id FROM s_kept)
  GROUP BY t.specimen_id, l.poisonous
),
s_pred AS (
  SELECT specimen_id, poisonous AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY specimen_id ORDER BY score DESC, poisonous ASC) AS rn FROM s_scores
  ) WHERE rn = 1
),
s_train AS (SELECT site_id, count(*) AS train_rows FROM train GROUP BY site_id),
s_test AS (
  SELECT t.site_id, count(*) AS test_rows, count(p.prediction) AS kept_test_rows,
         count(*) FILTER (WHERE p.prediction = t.poisonous) AS correct
  FROM test t LEFT JOIN s_pred p USING (specimen_id) GROUP BY t.site_id
)
SELECT site_id, train_rows, test_rows, kept_test_rows,
       coalesce(correct::DOUBLE / nullif(kept_test_rows, 0), 0) AS accuracy
FROM s_train JOIN s_test USING (site_id)
