-- with: specimen_model
, btrain AS (SELECT t.*, s.biome FROM train t LEFT JOIN sites s USING (site_id)),
btest AS (SELECT t.*, s.biome FROM test t LEFT JOIN sites s USING (site_id)),
s_class AS (SELECT biome, poisonous, count(*) AS n_c FROM btrain GROUP BY biome, poisonous),
s_tl AS (UNPIVOT (SELECT specimen_id, biome, poisonous, cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing, gill_size, gill_color, stalk_shape, stalk_surface_above_ring, stalk_color_above_ring, veil_color, ring_number, ring_type, spore_print_color, population, habitat FROM btrain) ON cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing, gill_size, gill_color, stalk_shape, stalk_surface_above_ring, stalk_color_above_ring, veil_color, ring_number, ring_type, spore_print_color, population, habitat INTO NAME feature VALUE value),
s_dom AS (SELECT DISTINCT biome, feature, value FROM s_tl),
s_cell AS (SELECT biome, poisonous, feature, value, count(*) AS n FROM s_tl GROUP BY ALL),
s_grid AS (
  SELECT c.biome, c.poisonous, d.feature, d.value, coalesce(k.n, 0) AS n, c.n_c
  FROM s_class c JOIN s_dom d ON d.biome IS NOT DISTINCT FROM c.biome
  LEFT JOIN s_cell k ON k.biome IS NOT DISTINCT FROM c.biome AND k.poisonous = c.poisonous AND k.feature = d.feature AND k.value = d.value
),
s_lik AS (
  SELECT biome, poisonous, feature, value,
    CASE WHEN min(n) OVER (PARTITION BY biome, poisonous, feature) = 0
         THEN ln((n + 1)::DOUBLE / (n_c + count(*) OVER (PARTITION BY biome, poisonous, feature))::DOUBLE)
         ELSE ln(n::DOUBLE / n_c::DOUBLE) END AS log_prob
  FROM s_grid
),
s_prior AS (SELECT biome, poisonous, ln(n_c::DOUBLE / sum(n_c) OVER (PARTITION BY biome)) AS log_prior FROM s_class),
s_test_long AS (UNPIVOT (SELECT specimen_id, biome, cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing, gill_size, gill_color, stalk_shape, stalk_surface_above_ring, stalk_color_above_ring, veil_color, ring_number, ring_type, spore_print_color, population, habitat FROM btest) ON cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing, gill_size, gill_color, stalk_shape, stalk_surface_above_ring, stalk_color_above_ring, veil_color, ring_number, ring_type, spore_print_color, population, habitat INTO NAME feature VALUE value),
s_unseen AS (SELECT DISTINCT t.specimen_id FROM s_test_long t ANTI JOIN s_dom d ON d.biome IS NOT DISTINCT FROM t.biome AND d.feature = t.feature AND d.value = t.value),
s_kept AS (SELECT * FROM btest WHERE specimen_id NOT IN (SELECT specimen_id FROM s_unseen)),
s_scores AS (
  SELECT t.specimen_id, l.poisonous, any_value(p.log_prior) + sum(l.log_prob) AS score
  FROM s_test_long t
  JOIN s_lik l ON l.biome IS NOT DISTINCT FROM t.biome AND l.feature = t.feature AND l.value = t.value
  JOIN s_prior p ON p.biome IS NOT DISTINCT FROM l.biome AND p.poisonous = l.poisonous
  WHERE t.specimen_id IN (SELECT specimen_id FROM s_kept)
  GROUP BY t.specimen_id, l.poisonous
),
s_pred AS (
  SELECT specimen_id, poisonous AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY specimen_id ORDER BY score DESC, poisonous ASC) AS rn FROM s_scores
  ) WHERE rn = 1
),
s_train AS (SELECT biome, count(*) AS train_rows FROM btrain GROUP BY biome),
s_test AS (
  SELECT t.biome, count(*) AS test_rows, count(p.prediction) AS kept_test_rows,
         count(*) FILTER (WHERE p.prediction = t.poisonous) AS correct
  FROM btest t LEFT JOIN s_pred p USING (specimen_id) GROUP BY t.biome
)
SELECT s_train.biome, train_rows, test_rows, kept_test_rows,
       coalesce(correct::DOUBLE / nullif(kept_test_rows, 0), 0) AS accuracy
FROM s_train JOIN s_test ON s_train.biome IS NOT DISTINCT FROM s_test.biome
