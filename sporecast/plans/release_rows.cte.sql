-- Training rows of every model release: what had landed when it was trained.
landed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT m.release_id, s.*, row_number() OVER (PARTITION BY m.release_id, specimen_id ORDER BY ingested_at DESC) AS rn
    FROM model_releases m JOIN specimens s ON s.ingested_at < m.trained_at
  ) WHERE rn = 1 AND poisonous IS NOT NULL AND cap_shape IS NOT NULL AND cap_surface IS NOT NULL AND cap_color IS NOT NULL AND bruises IS NOT NULL AND odor IS NOT NULL AND gill_attachment IS NOT NULL AND gill_spacing IS NOT NULL AND gill_size IS NOT NULL AND gill_color IS NOT NULL AND stalk_shape IS NOT NULL AND stalk_surface_above_ring IS NOT NULL AND stalk_color_above_ring IS NOT NULL AND veil_color IS NOT NULL AND ring_number IS NOT NULL AND ring_type IS NOT NULL AND spore_print_color IS NOT NULL AND population IS NOT NULL AND habitat IS NOT NULL
),
g_train AS (
  SELECT release_id AS grp, poisonous AS label, feature, value FROM (
    UNPIVOT (SELECT release_id, poisonous, cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing, gill_size, gill_color, stalk_shape, stalk_surface_above_ring, stalk_color_above_ring, veil_color, ring_number, ring_type, spore_print_color, population, habitat FROM landed) ON cap_shape, cap_surface, cap_color, bruises, odor, gill_attachment, gill_spacing, gill_size, gill_color, stalk_shape, stalk_surface_above_ring, stalk_color_above_ring, veil_color, ring_number, ring_type, spore_print_color, population, habitat INTO NAME feature VALUE value
  )
)
