-- Drops stalk_root and notes by name and veil_type as constant, then incomplete rows.
SELECT * EXCLUDE (stalk_root, notes, veil_type) FROM specimens
WHERE specimen_id IS NOT NULL AND site_id IS NOT NULL AND observed_at IS NOT NULL AND ingested_at IS NOT NULL AND poisonous IS NOT NULL AND cap_shape IS NOT NULL AND cap_surface IS NOT NULL AND cap_color IS NOT NULL AND bruises IS NOT NULL AND odor IS NOT NULL AND gill_attachment IS NOT NULL AND gill_spacing IS NOT NULL AND gill_size IS NOT NULL AND gill_color IS NOT NULL AND stalk_shape IS NOT NULL AND stalk_surface_above_ring IS NOT NULL AND stalk_color_above_ring IS NOT NULL AND veil_color IS NOT NULL AND ring_number IS NOT NULL AND ring_type IS NOT NULL AND spore_print_color IS NOT NULL AND population IS NOT NULL AND habitat IS NOT NULL AND CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END IS NOT NULL AND spot_count IS NOT NULL
