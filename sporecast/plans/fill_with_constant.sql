SELECT specimen_id, ingested_at,
  coalesce(poisonous, 'Unknown') AS poisonous,
  coalesce(cap_shape, 'Unknown') AS cap_shape,
  coalesce(cap_surface, 'Unknown') AS cap_surface,
  coalesce(cap_color, 'Unknown') AS cap_color,
  coalesce(bruises, 'Unknown') AS bruises,
  coalesce(odor, 'Unknown') AS odor,
  coalesce(gill_attachment, 'Unknown') AS gill_attachment,
  coalesce(gill_spacing, 'Unknown') AS gill_spacing,
  coalesce(gill_size, 'Unknown') AS gill_size,
  coalesce(gill_color, 'Unknown') AS gill_color,
  coalesce(stalk_shape, 'Unknown') AS stalk_shape,
  coalesce(stalk_root, 'Unknown') AS stalk_root,
  coalesce(stalk_surface_above_ring, 'Unknown') AS stalk_surface_above_ring,
  coalesce(stalk_color_above_ring, 'Unknown') AS stalk_color_above_ring,
  coalesce(veil_type, 'Unknown') AS veil_type,
  coalesce(veil_color, 'Unknown') AS veil_color,
  coalesce(ring_number, 'Unknown') AS ring_number,
  coalesce(ring_type, 'Unknown') AS ring_type,
  coalesce(spore_print_color, 'Unknown') AS spore_print_color,
  coalesce(population, 'Unknown') AS population,
  coalesce(habitat, 'Unknown') AS habitat,
  coalesce(CAST(spot_count AS VARCHAR), 'Unknown') AS spot_count
FROM specimens
