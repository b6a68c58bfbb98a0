SELECT
  coalesce(specimen_id, (SELECT v FROM (SELECT specimen_id AS v, count(*) AS k FROM specimens WHERE specimen_id IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS specimen_id,
  coalesce(site_id, (SELECT v FROM (SELECT site_id AS v, count(*) AS k FROM specimens WHERE site_id IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS site_id,
  coalesce(observed_at, (SELECT v FROM (SELECT observed_at AS v, count(*) AS k FROM specimens WHERE observed_at IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS observed_at,
  coalesce(ingested_at, (SELECT v FROM (SELECT ingested_at AS v, count(*) AS k FROM specimens WHERE ingested_at IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS ingested_at,
  coalesce(poisonous, (SELECT v FROM (SELECT poisonous AS v, count(*) AS k FROM specimens WHERE poisonous IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS poisonous,
  coalesce(cap_shape, (SELECT v FROM (SELECT cap_shape AS v, count(*) AS k FROM specimens WHERE cap_shape IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS cap_shape,
  coalesce(cap_surface, (SELECT v FROM (SELECT cap_surface AS v, count(*) AS k FROM specimens WHERE cap_surface IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS cap_surface,
  coalesce(cap_color, (SELECT v FROM (SELECT cap_color AS v, count(*) AS k FROM specimens WHERE cap_color IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS cap_color,
  coalesce(bruises, (SELECT v FROM (SELECT bruises AS v, count(*) AS k FROM specimens WHERE bruises IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS bruises,
  coalesce(odor, (SELECT v FROM (SELECT odor AS v, count(*) AS k FROM specimens WHERE odor IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS odor,
  coalesce(gill_attachment, (SELECT v FROM (SELECT gill_attachment AS v, count(*) AS k FROM specimens WHERE gill_attachment IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS gill_attachment,
  coalesce(gill_spacing, (SELECT v FROM (SELECT gill_spacing AS v, count(*) AS k FROM specimens WHERE gill_spacing IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS gill_spacing,
  coalesce(gill_size, (SELECT v FROM (SELECT gill_size AS v, count(*) AS k FROM specimens WHERE gill_size IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS gill_size,
  coalesce(gill_color, (SELECT v FROM (SELECT gill_color AS v, count(*) AS k FROM specimens WHERE gill_color IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS gill_color,
  coalesce(stalk_shape, (SELECT v FROM (SELECT stalk_shape AS v, count(*) AS k FROM specimens WHERE stalk_shape IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS stalk_shape,
  coalesce(stalk_root, (SELECT v FROM (SELECT stalk_root AS v, count(*) AS k FROM specimens WHERE stalk_root IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS stalk_root,
  coalesce(stalk_surface_above_ring, (SELECT v FROM (SELECT stalk_surface_above_ring AS v, count(*) AS k FROM specimens WHERE stalk_surface_above_ring IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS stalk_surface_above_ring,
  coalesce(stalk_color_above_ring, (SELECT v FROM (SELECT stalk_color_above_ring AS v, count(*) AS k FROM specimens WHERE stalk_color_above_ring IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS stalk_color_above_ring,
  coalesce(veil_type, (SELECT v FROM (SELECT veil_type AS v, count(*) AS k FROM specimens WHERE veil_type IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS veil_type,
  coalesce(veil_color, (SELECT v FROM (SELECT veil_color AS v, count(*) AS k FROM specimens WHERE veil_color IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS veil_color,
  coalesce(ring_number, (SELECT v FROM (SELECT ring_number AS v, count(*) AS k FROM specimens WHERE ring_number IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS ring_number,
  coalesce(ring_type, (SELECT v FROM (SELECT ring_type AS v, count(*) AS k FROM specimens WHERE ring_type IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS ring_type,
  coalesce(spore_print_color, (SELECT v FROM (SELECT spore_print_color AS v, count(*) AS k FROM specimens WHERE spore_print_color IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS spore_print_color,
  coalesce(population, (SELECT v FROM (SELECT population AS v, count(*) AS k FROM specimens WHERE population IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS population,
  coalesce(habitat, (SELECT v FROM (SELECT habitat AS v, count(*) AS k FROM specimens WHERE habitat IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS habitat,
  coalesce(CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END, (SELECT v FROM (SELECT CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END AS v, count(*) AS k FROM specimens WHERE CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS cap_diameter,
  coalesce(spot_count, (SELECT v FROM (SELECT spot_count AS v, count(*) AS k FROM specimens WHERE spot_count IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS spot_count,
  coalesce(notes, (SELECT v FROM (SELECT notes AS v, count(*) AS k FROM specimens WHERE notes IS NOT NULL GROUP BY 1) ORDER BY k DESC, v ASC LIMIT 1)) AS notes
FROM specimens
