-- with: specimen_model
SELECT c.specimen_id, p.prediction
FROM cur c
LEFT JOIN (
  SELECT specimen_id, poisonous AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY specimen_id ORDER BY score DESC, poisonous ASC) AS rn FROM (
      SELECT a.specimen_id, l.poisonous, any_value(pr.log_prior) + sum(l.log_prob) AS score
      FROM (SELECT specimen_id, feature, value FROM (SELECT specimen_id, cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing, gill_size, gill_color, stalk_shape, stalk_surface_above_ring, stalk_color_above_ring, veil_color, ring_number, ring_type, spore_print_color, population, habitat FROM cur) UNPIVOT INCLUDE NULLS (value FOR feature IN (cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing, gill_size, gill_color, stalk_shape, stalk_surface_above_ring, stalk_color_above_ring, veil_color, ring_number, ring_type, spore_print_color, population, habitat))) a
      JOIN lik l ON l.feature = a.feature AND l.value = a.value
      JOIN priors pr ON pr.poisonous = l.poisonous
      WHERE a.specimen_id NOT IN (
        SELECT b.specimen_id FROM (SELECT specimen_id, feature, value FROM (SELECT specimen_id, cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing, gill_size, gill_color, stalk_shape, stalk_surface_above_ring, stalk_color_above_ring, veil_color, ring_number, ring_type, spore_print_color, population, habitat FROM cur) UNPIVOT INCLUDE NULLS (value FOR feature IN (cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing, gill_size, gill_color, stalk_shape, stalk_surface_above_ring, stalk_color_above_ring, veil_color, ring_number, ring_type, spore_print_color, population, habitat))) b
        WHERE b.value IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = b.feature AND d.value = b.value)
      )
      GROUP BY a.specimen_id, l.poisonous
    )
  ) WHERE rn = 1
) p USING (specimen_id)
