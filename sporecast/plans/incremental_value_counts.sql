SELECT poisonous, feature, value, count(*) AS n FROM (
  UNPIVOT (SELECT DISTINCT ON (specimen_id, ingested_at) * FROM specimens WHERE poisonous IS NOT NULL)
  ON cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing, gill_size, gill_color, stalk_shape, stalk_surface_above_ring, stalk_color_above_ring, veil_color, ring_number, ring_type, spore_print_color, population, habitat INTO NAME feature VALUE value
) GROUP BY 1, 2, 3
