-- Shared definitions: clean current specimens, the time split at 2026-01-01 UTC,
-- and the conditionally smoothed model trained on the earlier rows.
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY specimen_id ORDER BY ingested_at DESC) AS rn FROM specimens
  ) WHERE rn = 1
),
clean AS (
  SELECT * FROM cur
  WHERE poisonous IS NOT NULL
    AND cap_shape IS NOT NULL
    AND cap_surface IS NOT NULL
    AND cap_color IS NOT NULL
    AND bruises IS NOT NULL
    AND odor IS NOT NULL
    AND gill_attachment IS NOT NULL
    AND gill_spacing IS NOT NULL
    AND gill_size IS NOT NULL
    AND gill_color IS NOT NULL
    AND stalk_shape IS NOT NULL
    AND stalk_surface_above_ring IS NOT NULL
    AND stalk_color_above_ring IS NOT NULL
    AND veil_color IS NOT NULL
    AND ring_number IS NOT NULL
    AND ring_type IS NOT NULL
    AND spore_print_color IS NOT NULL
    AND population IS NOT NULL
    AND habitat IS NOT NULL
),
train AS (SELECT * FROM clean WHERE observed_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'),
test AS (SELECT * FROM clean WHERE observed_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'),
train_long AS (
  UNPIVOT (SELECT specimen_id, poisonous, cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing, gill_size, gill_color, stalk_shape, stalk_surface_above_ring, stalk_color_above_ring, veil_color, ring_number, ring_type, spore_print_color, population, habitat FROM train)
  ON cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing, gill_size, gill_color, stalk_shape, stalk_surface_above_ring, stalk_color_above_ring, veil_color, ring_number, ring_type, spore_print_color, population, habitat INTO NAME feature VALUE value
),
test_long AS (
  UNPIVOT (SELECT specimen_id, cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing, gill_size, gill_color, stalk_shape, stalk_surface_above_ring, stalk_color_above_ring, veil_color, ring_number, ring_type, spore_print_color, population, habitat FROM test)
  ON cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing, gill_size, gill_color, stalk_shape, stalk_surface_above_ring, stalk_color_above_ring, veil_color, ring_number, ring_type, spore_print_color, population, habitat INTO NAME feature VALUE value
),
domain AS (SELECT DISTINCT feature, value FROM train_long),
class_n AS (SELECT poisonous, count(*) AS n_c FROM train GROUP BY poisonous),
cell_n AS (SELECT poisonous, feature, value, count(*) AS n FROM train_long GROUP BY poisonous, feature, value),
grid AS (
  SELECT c.poisonous, d.feature, d.value, coalesce(k.n, 0) AS n, c.n_c
  FROM class_n c CROSS JOIN domain d
  LEFT JOIN cell_n k ON k.poisonous = c.poisonous AND k.feature = d.feature AND k.value = d.value
),
grid2 AS (
  SELECT *, min(n) OVER (PARTITION BY poisonous, feature) = 0 AS has_zero,
         count(*) OVER (PARTITION BY poisonous, feature) AS vf
  FROM grid
),
lik AS (
  SELECT poisonous, feature, value, n, has_zero AS smoothed,
         CASE WHEN has_zero THEN ln((n + 1)::DOUBLE / (n_c + vf)::DOUBLE) ELSE ln(n::DOUBLE / n_c::DOUBLE) END AS log_prob
  FROM grid2
),
priors AS (SELECT poisonous, n_c AS n, ln(n_c::DOUBLE / sum(n_c) OVER ()) AS log_prior FROM class_n),
unseen AS (
  SELECT t.specimen_id, t.feature, t.value FROM test_long t
  ANTI JOIN domain d ON t.feature = d.feature AND t.value = d.value
),
kept AS (SELECT * FROM test WHERE specimen_id NOT IN (SELECT specimen_id FROM unseen)),
scores AS (
  SELECT t.specimen_id, l.poisonous, any_value(p.log_prior) + sum(l.log_prob) AS score
  FROM test_long t
  JOIN lik l ON l.feature = t.feature AND l.value = t.value
  JOIN priors p ON p.poisonous = l.poisonous
  WHERE t.specimen_id IN (SELECT specimen_id FROM kept)
  GROUP BY t.specimen_id, l.poisonous
),
pred AS (
  SELECT specimen_id, poisonous AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY specimen_id ORDER BY score DESC, poisonous ASC) AS rn FROM scores
  ) WHERE rn = 1
),
labelled AS (SELECT k.specimen_id, k.site_id, k.poisonous, p.prediction FROM kept k JOIN pred p USING (specimen_id)),
confusion AS (
  SELECT count(*) FILTER (WHERE prediction = 'p' AND poisonous = 'p') AS tp,
         count(*) FILTER (WHERE prediction = 'p' AND poisonous <> 'p') AS fp,
         count(*) FILTER (WHERE prediction <> 'p' AND poisonous <> 'p') AS tn,
         count(*) FILTER (WHERE prediction <> 'p' AND poisonous = 'p') AS fn,
         count(*) FILTER (WHERE prediction = poisonous) AS exact,
         count(*) AS n
  FROM labelled
)
