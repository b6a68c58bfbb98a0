SELECT 'specimen_id' AS column_name, 1 AS position, count(DISTINCT specimen_id) AS distinct_values, count(*) FILTER (WHERE specimen_id IS NULL) AS null_count, count(DISTINCT specimen_id) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'site_id' AS column_name, 2 AS position, count(DISTINCT site_id) AS distinct_values, count(*) FILTER (WHERE site_id IS NULL) AS null_count, count(DISTINCT site_id) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'observed_at' AS column_name, 3 AS position, count(DISTINCT observed_at) AS distinct_values, count(*) FILTER (WHERE observed_at IS NULL) AS null_count, count(DISTINCT observed_at) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'ingested_at' AS column_name, 4 AS position, count(DISTINCT ingested_at) AS distinct_values, count(*) FILTER (WHERE ingested_at IS NULL) AS null_count, count(DISTINCT ingested_at) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'poisonous' AS column_name, 5 AS position, count(DISTINCT poisonous) AS distinct_values, count(*) FILTER (WHERE poisonous IS NULL) AS null_count, count(DISTINCT poisonous) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'cap_shape' AS column_name, 6 AS position, count(DISTINCT cap_shape) AS distinct_values, count(*) FILTER (WHERE cap_shape IS NULL) AS null_count, count(DISTINCT cap_shape) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'cap_surface' AS column_name, 7 AS position, count(DISTINCT cap_surface) AS distinct_values, count(*) FILTER (WHERE cap_surface IS NULL) AS null_count, count(DISTINCT cap_surface) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'cap_color' AS column_name, 8 AS position, count(DISTINCT cap_color) AS distinct_values, count(*) FILTER (WHERE cap_color IS NULL) AS null_count, count(DISTINCT cap_color) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL OR cap_color IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'bruises' AS column_name, 9 AS position, count(DISTINCT bruises) AS distinct_values, count(*) FILTER (WHERE bruises IS NULL) AS null_count, count(DISTINCT bruises) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL OR cap_color IS NULL OR bruises IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'odor' AS column_name, 10 AS position, count(DISTINCT odor) AS distinct_values, count(*) FILTER (WHERE odor IS NULL) AS null_count, count(DISTINCT odor) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL OR cap_color IS NULL OR bruises IS NULL OR odor IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'gill_attachment' AS column_name, 11 AS position, count(DISTINCT gill_attachment) AS distinct_values, count(*) FILTER (WHERE gill_attachment IS NULL) AS null_count, count(DISTINCT gill_attachment) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL OR cap_color IS NULL OR bruises IS NULL OR odor IS NULL OR gill_attachment IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'gill_spacing' AS column_name, 12 AS position, count(DISTINCT gill_spacing) AS distinct_values, count(*) FILTER (WHERE gill_spacing IS NULL) AS null_count, count(DISTINCT gill_spacing) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL OR cap_color IS NULL OR bruises IS NULL OR odor IS NULL OR gill_attachment IS NULL OR gill_spacing IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'gill_size' AS column_name, 13 AS position, count(DISTINCT gill_size) AS distinct_values, count(*) FILTER (WHERE gill_size IS NULL) AS null_count, count(DISTINCT gill_size) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL OR cap_color IS NULL OR bruises IS NULL OR odor IS NULL OR gill_attachment IS NULL OR gill_spacing IS NULL OR gill_size IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'gill_color' AS column_name, 14 AS position, count(DISTINCT gill_color) AS distinct_values, count(*) FILTER (WHERE gill_color IS NULL) AS null_count, count(DISTINCT gill_color) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL OR cap_color IS NULL OR bruises IS NULL OR odor IS NULL OR gill_attachment IS NULL OR gill_spacing IS NULL OR gill_size IS NULL OR gill_color IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'stalk_shape' AS column_name, 15 AS position, count(DISTINCT stalk_shape) AS distinct_values, count(*) FILTER (WHERE stalk_shape IS NULL) AS null_count, count(DISTINCT stalk_shape) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL OR cap_color IS NULL OR bruises IS NULL OR odor IS NULL OR gill_attachment IS NULL OR gill_spacing IS NULL OR gill_size IS NULL OR gill_color IS NULL OR stalk_shape IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'stalk_root' AS column_name, 16 AS position, count(DISTINCT stalk_root) AS distinct_values, count(*) FILTER (WHERE stalk_root IS NULL) AS null_count, count(DISTINCT stalk_root) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL OR cap_color IS NULL OR bruises IS NULL OR odor IS NULL OR gill_attachment IS NULL OR gill_spacing IS NULL OR gill_size IS NULL OR gill_color IS NULL OR stalk_shape IS NULL OR stalk_root IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'stalk_surface_above_ring' AS column_name, 17 AS position, count(DISTINCT stalk_surface_above_ring) AS distinct_values, count(*) FILTER (WHERE stalk_surface_above_ring IS NULL) AS null_count, count(DISTINCT stalk_surface_above_ring) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL OR cap_color IS NULL OR bruises IS NULL OR odor IS NULL OR gill_attachment IS NULL OR gill_spacing IS NULL OR gill_size IS NULL OR gill_color IS NULL OR stalk_shape IS NULL OR stalk_root IS NULL OR stalk_surface_above_ring IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'stalk_color_above_ring' AS column_name, 18 AS position, count(DISTINCT stalk_color_above_ring) AS distinct_values, count(*) FILTER (WHERE stalk_color_above_ring IS NULL) AS null_count, count(DISTINCT stalk_color_above_ring) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL OR cap_color IS NULL OR bruises IS NULL OR odor IS NULL OR gill_attachment IS NULL OR gill_spacing IS NULL OR gill_size IS NULL OR gill_color IS NULL OR stalk_shape IS NULL OR stalk_root IS NULL OR stalk_surface_above_ring IS NULL OR stalk_color_above_ring IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'veil_type' AS column_name, 19 AS position, count(DISTINCT veil_type) AS distinct_values, count(*) FILTER (WHERE veil_type IS NULL) AS null_count, count(DISTINCT veil_type) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL OR cap_color IS NULL OR bruises IS NULL OR odor IS NULL OR gill_attachment IS NULL OR gill_spacing IS NULL OR gill_size IS NULL OR gill_color IS NULL OR stalk_shape IS NULL OR stalk_root IS NULL OR stalk_surface_above_ring IS NULL OR stalk_color_above_ring IS NULL OR veil_type IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'veil_color' AS column_name, 20 AS position, count(DISTINCT veil_color) AS distinct_values, count(*) FILTER (WHERE veil_color IS NULL) AS null_count, count(DISTINCT veil_color) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL OR cap_color IS NULL OR bruises IS NULL OR odor IS NULL OR gill_attachment IS NULL OR gill_spacing IS NULL OR gill_size IS NULL OR gill_color IS NULL OR stalk_shape IS NULL OR stalk_root IS NULL OR stalk_surface_above_ring IS NULL OR stalk_color_above_ring IS NULL OR veil_type IS NULL OR veil_color IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'ring_number' AS column_name, 21 AS position, count(DISTINCT ring_number) AS distinct_values, count(*) FILTER (WHERE ring_number IS NULL) AS null_count, count(DISTINCT ring_number) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL OR cap_color IS NULL OR bruises IS NULL OR odor IS NULL OR gill_attachment IS NULL OR gill_spacing IS NULL OR gill_size IS NULL OR gill_color IS NULL OR stalk_shape IS NULL OR stalk_root IS NULL OR stalk_surface_above_ring IS NULL OR stalk_color_above_ring IS NULL OR veil_type IS NULL OR veil_color IS NULL OR ring_number IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'ring_type' AS column_name, 22 AS position, count(DISTINCT ring_type) AS distinct_values, count(*) FILTER (WHERE ring_type IS NULL) AS null_count, count(DISTINCT ring_type) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL OR cap_color IS NULL OR bruises IS NULL OR odor IS NULL OR gill_attachment IS NULL OR gill_spacing IS NULL OR gill_size IS NULL OR gill_color IS NULL OR stalk_shape IS NULL OR stalk_root IS NULL OR stalk_surface_above_ring IS NULL OR stalk_color_above_ring IS NULL OR veil_type IS NULL OR veil_color IS NULL OR ring_number IS NULL OR ring_type IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'spore_print_color' AS column_name, 23 AS position, count(DISTINCT spore_print_color) AS distinct_values, count(*) FILTER (WHERE spore_print_color IS NULL) AS null_count, count(DISTINCT spore_print_color) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL OR cap_color IS NULL OR bruises IS NULL OR odor IS NULL OR gill_attachment IS NULL OR gill_spacing IS NULL OR gill_size IS NULL OR gill_color IS NULL OR stalk_shape IS NULL OR stalk_root IS NULL OR stalk_surface_above_ring IS NULL OR stalk_color_above_ring IS NULL OR veil_type IS NULL OR veil_color IS NULL OR ring_number IS NULL OR ring_type IS NULL OR spore_print_color IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'population' AS column_name, 24 AS position, count(DISTINCT population) AS distinct_values, count(*) FILTER (WHERE population IS NULL) AS null_count, count(DISTINCT population) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL OR cap_color IS NULL OR bruises IS NULL OR odor IS NULL OR gill_attachment IS NULL OR gill_spacing IS NULL OR gill_size IS NULL OR gill_color IS NULL OR stalk_shape IS NULL OR stalk_root IS NULL OR stalk_surface_above_ring IS NULL OR stalk_color_above_ring IS NULL OR veil_type IS NULL OR veil_color IS NULL OR ring_number IS NULL OR ring_type IS NULL OR spore_print_color IS NULL OR population IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'habitat' AS column_name, 25 AS position, count(DISTINCT habitat) AS distinct_values, count(*) FILTER (WHERE habitat IS NULL) AS null_count, count(DISTINCT habitat) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL OR cap_color IS NULL OR bruises IS NULL OR odor IS NULL OR gill_attachment IS NULL OR gill_spacing IS NULL OR gill_size IS NULL OR gill_color IS NULL OR stalk_shape IS NULL OR stalk_root IS NULL OR stalk_surface_above_ring IS NULL OR stalk_color_above_ring IS NULL OR veil_type IS NULL OR veil_color IS NULL OR ring_number IS NULL OR ring_type IS NULL OR spore_print_color IS NULL OR population IS NULL OR habitat IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'cap_diameter' AS column_name, 26 AS position, count(DISTINCT CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END) AS distinct_values, count(*) FILTER (WHERE CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END IS NULL) AS null_count, count(DISTINCT CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL OR cap_color IS NULL OR bruises IS NULL OR odor IS NULL OR gill_attachment IS NULL OR gill_spacing IS NULL OR gill_size IS NULL OR gill_color IS NULL OR stalk_shape IS NULL OR stalk_root IS NULL OR stalk_surface_above_ring IS NULL OR stalk_color_above_ring IS NULL OR veil_type IS NULL OR veil_color IS NULL OR ring_number IS NULL OR ring_type IS NULL OR spore_print_color IS NULL OR population IS NULL OR habitat IS NULL OR CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'spot_count' AS column_name, 27 AS position, count(DISTINCT spot_count) AS distinct_values, count(*) FILTER (WHERE spot_count IS NULL) AS null_count, count(DISTINCT spot_count) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL OR cap_color IS NULL OR bruises IS NULL OR odor IS NULL OR gill_attachment IS NULL OR gill_spacing IS NULL OR gill_size IS NULL OR gill_color IS NULL OR stalk_shape IS NULL OR stalk_root IS NULL OR stalk_surface_above_ring IS NULL OR stalk_color_above_ring IS NULL OR veil_type IS NULL OR veil_color IS NULL OR ring_number IS NULL OR ring_type IS NULL OR spore_print_color IS NULL OR population IS NULL OR habitat IS NULL OR CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END IS NULL OR spot_count IS NULL) AS rows_with_null FROM specimens
UNION ALL
SELECT 'notes' AS column_name, 28 AS position, count(DISTINCT notes) AS distinct_values, count(*) FILTER (WHERE notes IS NULL) AS null_count, count(DISTINCT notes) < 2 AS constant, count(*) FILTER (WHERE specimen_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR ingested_at IS NULL OR poisonous IS NULL OR cap_shape IS NULL OR cap_surface IS NULL OR cap_color IS NULL OR bruises IS NULL OR odor IS NULL OR gill_attachment IS NULL OR gill_spacing IS NULL OR gill_size IS NULL OR gill_color IS NULL OR stalk_shape IS NULL OR stalk_root IS NULL OR stalk_surface_above_ring IS NULL OR stalk_color_above_ring IS NULL OR veil_type IS NULL OR veil_color IS NULL OR ring_number IS NULL OR ring_type IS NULL OR spore_print_color IS NULL OR population IS NULL OR habitat IS NULL OR CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END IS NULL OR spot_count IS NULL OR notes IS NULL) AS rows_with_null FROM specimens
