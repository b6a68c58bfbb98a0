keyed AS (
  SELECT *, coalesce(map_keys(features), []::VARCHAR[]) AS keys FROM predict_requests
),
checked AS (
  SELECT *,
    list_sort(list_filter(['cap-shape', 'cap-surface', 'cap-color', 'bruises', 'odor', 'gill-attachment', 'gill-spacing', 'gill-size', 'gill-color', 'stalk-shape', 'stalk-surface-above-ring', 'stalk-color-above-ring', 'veil-color', 'ring-number', 'ring-type', 'spore-print-color', 'population', 'habitat'], lambda x: NOT list_contains(keys, x))) AS missing_list,
    list_sort(list_filter(keys, lambda x: NOT list_contains(['cap-shape', 'cap-surface', 'cap-color', 'bruises', 'odor', 'gill-attachment', 'gill-spacing', 'gill-size', 'gill-color', 'stalk-shape', 'stalk-surface-above-ring', 'stalk-color-above-ring', 'veil-color', 'ring-number', 'ring-type', 'spore-print-color', 'population', 'habitat'], x))) AS unknown_list
  FROM keyed
),
checked2 AS (
  SELECT request_id, received_at, features,
    CASE WHEN len(missing_list) > 0 THEN 'missing_features'
         WHEN len(unknown_list) > 0 THEN 'unknown_features'
         WHEN coalesce(
      CASE WHEN features['cap-shape'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'cap_shape' AND d.value = features['cap-shape']) THEN 'cap-shape=' || coalesce(features['cap-shape'], '') END,
      CASE WHEN features['cap-surface'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'cap_surface' AND d.value = features['cap-surface']) THEN 'cap-surface=' || coalesce(features['cap-surface'], '') END,
      CASE WHEN features['cap-color'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'cap_color' AND d.value = features['cap-color']) THEN 'cap-color=' || coalesce(features['cap-color'], '') END,
      CASE WHEN features['bruises'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'bruises' AND d.value = features['bruises']) THEN 'bruises=' || coalesce(features['bruises'], '') END,
      CASE WHEN features['odor'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'odor' AND d.value = features['odor']) THEN 'odor=' || coalesce(features['odor'], '') END,
      CASE WHEN features['gill-attachment'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'gill_attachment' AND d.value = features['gill-attachment']) THEN 'gill-attachment=' || coalesce(features['gill-attachment'], '') END,
      CASE WHEN features['gill-spacing'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'gill_spacing' AND d.value = features['gill-spacing']) THEN 'gill-spacing=' || coalesce(features['gill-spacing'], '') END,
      CASE WHEN features['gill-size'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'gill_size' AND d.value = features['gill-size']) THEN 'gill-size=' || coalesce(features['gill-size'], '') END,
      CASE WHEN features['gill-color'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'gill_color' AND d.value = features['gill-color']) THEN 'gill-color=' || coalesce(features['gill-color'], '') END,
      CASE WHEN features['stalk-shape'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'stalk_shape' AND d.value = features['stalk-shape']) THEN 'stalk-shape=' || coalesce(features['stalk-shape'], '') END,
      CASE WHEN features['stalk-surface-above-ring'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'stalk_surface_above_ring' AND d.value = features['stalk-surface-above-ring']) THEN 'stalk-surface-above-ring=' || coalesce(features['stalk-surface-above-ring'], '') END,
      CASE WHEN features['stalk-color-above-ring'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'stalk_color_above_ring' AND d.value = features['stalk-color-above-ring']) THEN 'stalk-color-above-ring=' || coalesce(features['stalk-color-above-ring'], '') END,
      CASE WHEN features['veil-color'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'veil_color' AND d.value = features['veil-color']) THEN 'veil-color=' || coalesce(features['veil-color'], '') END,
      CASE WHEN features['ring-number'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'ring_number' AND d.value = features['ring-number']) THEN 'ring-number=' || coalesce(features['ring-number'], '') END,
      CASE WHEN features['ring-type'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'ring_type' AND d.value = features['ring-type']) THEN 'ring-type=' || coalesce(features['ring-type'], '') END,
      CASE WHEN features['spore-print-color'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'spore_print_color' AND d.value = features['spore-print-color']) THEN 'spore-print-color=' || coalesce(features['spore-print-color'], '') END,
      CASE WHEN features['population'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'population' AND d.value = features['population']) THEN 'population=' || coalesce(features['population'], '') END,
      CASE WHEN features['habitat'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'habitat' AND d.value = features['habitat']) THEN 'habitat=' || coalesce(features['habitat'], '') END) IS NOT NULL THEN 'unseen_value'
         ELSE 'ok' END AS status,
    CASE WHEN len(missing_list) > 0 THEN array_to_string(missing_list, ', ')
         WHEN len(unknown_list) > 0 THEN array_to_string(unknown_list, ', ')
         ELSE coalesce(
      CASE WHEN features['cap-shape'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'cap_shape' AND d.value = features['cap-shape']) THEN 'cap-shape=' || coalesce(features['cap-shape'], '') END,
      CASE WHEN features['cap-surface'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'cap_surface' AND d.value = features['cap-surface']) THEN 'cap-surface=' || coalesce(features['cap-surface'], '') END,
      CASE WHEN features['cap-color'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'cap_color' AND d.value = features['cap-color']) THEN 'cap-color=' || coalesce(features['cap-color'], '') END,
      CASE WHEN features['bruises'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'bruises' AND d.value = features['bruises']) THEN 'bruises=' || coalesce(features['bruises'], '') END,
      CASE WHEN features['odor'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'odor' AND d.value = features['odor']) THEN 'odor=' || coalesce(features['odor'], '') END,
      CASE WHEN features['gill-attachment'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'gill_attachment' AND d.value = features['gill-attachment']) THEN 'gill-attachment=' || coalesce(features['gill-attachment'], '') END,
      CASE WHEN features['gill-spacing'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'gill_spacing' AND d.value = features['gill-spacing']) THEN 'gill-spacing=' || coalesce(features['gill-spacing'], '') END,
      CASE WHEN features['gill-size'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'gill_size' AND d.value = features['gill-size']) THEN 'gill-size=' || coalesce(features['gill-size'], '') END,
      CASE WHEN features['gill-color'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'gill_color' AND d.value = features['gill-color']) THEN 'gill-color=' || coalesce(features['gill-color'], '') END,
      CASE WHEN features['stalk-shape'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'stalk_shape' AND d.value = features['stalk-shape']) THEN 'stalk-shape=' || coalesce(features['stalk-shape'], '') END,
      CASE WHEN features['stalk-surface-above-ring'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'stalk_surface_above_ring' AND d.value = features['stalk-surface-above-ring']) THEN 'stalk-surface-above-ring=' || coalesce(features['stalk-surface-above-ring'], '') END,
      CASE WHEN features['stalk-color-above-ring'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'stalk_color_above_ring' AND d.value = features['stalk-color-above-ring']) THEN 'stalk-color-above-ring=' || coalesce(features['stalk-color-above-ring'], '') END,
      CASE WHEN features['veil-color'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'veil_color' AND d.value = features['veil-color']) THEN 'veil-color=' || coalesce(features['veil-color'], '') END,
      CASE WHEN features['ring-number'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'ring_number' AND d.value = features['ring-number']) THEN 'ring-number=' || coalesce(features['ring-number'], '') END,
      CASE WHEN features['ring-type'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'ring_type' AND d.value = features['ring-type']) THEN 'ring-type=' || coalesce(features['ring-type'], '') END,
      CASE WHEN features['spore-print-color'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'spore_print_color' AND d.value = features['spore-print-color']) THEN 'spore-print-color=' || coalesce(features['spore-print-color'], '') END,
      CASE WHEN features['population'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'population' AND d.value = features['population']) THEN 'population=' || coalesce(features['population'], '') END,
      CASE WHEN features['habitat'] IS NULL OR NOT EXISTS (SELECT 1 FROM domain d WHERE d.feature = 'habitat' AND d.value = features['habitat']) THEN 'habitat=' || coalesce(features['habitat'], '') END) END AS detail
  FROM checked
),
req_w AS (
    SELECT request_id, l.poisonous, l.log_prob FROM (SELECT DISTINCT ON (request_id) * FROM checked2) c JOIN lik l ON l.feature = 'cap_shape' AND l.value = c.features['cap-shape'] WHERE c.status = 'ok'
    UNION ALL SELECT request_id, l.poisonous, l.log_prob FROM (SELECT DISTINCT ON (request_id) * FROM checked2) c JOIN lik l ON l.feature = 'cap_surface' AND l.value = c.features['cap-surface'] WHERE c.status = 'ok'
    UNION ALL SELECT request_id, l.poisonous, l.log_prob FROM (SELECT DISTINCT ON (request_id) * FROM checked2) c JOIN lik l ON l.feature = 'cap_color' AND l.value = c.features['cap-color'] WHERE c.status = 'ok'
    UNION ALL SELECT request_id, l.poisonous, l.log_prob FROM (SELECT DISTINCT ON (request_id) * FROM checked2) c JOIN lik l ON l.feature = 'bruises' AND l.value = c.features['bruises'] WHERE c.status = 'ok'
    UNION ALL SELECT request_id, l.poisonous, l.log_prob FROM (SELECT DISTINCT ON (request_id) * FROM checked2) c JOIN lik l ON l.feature = 'odor' AND l.value = c.features['odor'] WHERE c.status = 'ok'
    UNION ALL SELECT request_id, l.poisonous, l.log_prob FROM (SELECT DISTINCT ON (request_id) * FROM checked2) c JOIN lik l ON l.feature = 'gill_attachment' AND l.value = c.features['gill-attachment'] WHERE c.status = 'ok'
    UNION ALL SELECT request_id, l.poisonous, l.log_prob FROM (SELECT DISTINCT ON (request_id) * FROM checked2) c JOIN lik l ON l.feature = 'gill_spacing' AND l.value = c.features['gill-spacing'] WHERE c.status = 'ok'
    UNION ALL SELECT request_id, l.poisonous, l.log_prob FROM (SELECT DISTINCT ON (request_id) * FROM checked2) c JOIN lik l ON l.feature = 'gill_size' AND l.value = c.features['gill-size'] WHERE c.status = 'ok'
    UNION ALL SELECT request_id, l.poisonous, l.log_prob FROM (SELECT DISTINCT ON (request_id) * FROM checked2) c JOIN lik l ON l.feature = 'gill_color' AND l.value = c.features['gill-color'] WHERE c.status = 'ok'
    UNION ALL SELECT request_id, l.poisonous, l.log_prob FROM (SELECT DISTINCT ON (request_id) * FROM checked2) c JOIN lik l ON l.feature = 'stalk_shape' AND l.value = c.features['stalk-shape'] WHERE c.status = 'ok'
    UNION ALL SELECT request_id, l.poisonous, l.log_prob FROM (SELECT DISTINCT ON (request_id) * FROM checked2) c JOIN lik l ON l.feature = 'stalk_surface_above_ring' AND l.value = c.features['stalk-surface-above-ring'] WHERE c.status = 'ok'
    UNION ALL SELECT request_id, l.poisonous, l.log_prob FROM (SELECT DISTINCT ON (request_id) * FROM checked2) c JOIN lik l ON l.feature = 'stalk_color_above_ring' AND l.value = c.features['stalk-color-above-ring'] WHERE c.status = 'ok'
    UNION ALL SELECT request_id, l.poisonous, l.log_prob FROM (SELECT DISTINCT ON (request_id) * FROM checked2) c JOIN lik l ON l.feature = 'veil_color' AND l.value = c.features['veil-color'] WHERE c.status = 'ok'
    UNION ALL SELECT request_id, l.poisonous, l.log_prob FROM (SELECT DISTINCT ON (request_id) * FROM checked2) c JOIN lik l ON l.feature = 'ring_number' AND l.value = c.features['ring-number'] WHERE c.status = 'ok'
    UNION ALL SELECT request_id, l.poisonous, l.log_prob FROM (SELECT DISTINCT ON (request_id) * FROM checked2) c JOIN lik l ON l.feature = 'ring_type' AND l.value = c.features['ring-type'] WHERE c.status = 'ok'
    UNION ALL SELECT request_id, l.poisonous, l.log_prob FROM (SELECT DISTINCT ON (request_id) * FROM checked2) c JOIN lik l ON l.feature = 'spore_print_color' AND l.value = c.features['spore-print-color'] WHERE c.status = 'ok'
    UNION ALL SELECT request_id, l.poisonous, l.log_prob FROM (SELECT DISTINCT ON (request_id) * FROM checked2) c JOIN lik l ON l.feature = 'population' AND l.value = c.features['population'] WHERE c.status = 'ok'
    UNION ALL SELECT request_id, l.poisonous, l.log_prob FROM (SELECT DISTINCT ON (request_id) * FROM checked2) c JOIN lik l ON l.feature = 'habitat' AND l.value = c.features['habitat'] WHERE c.status = 'ok'
),
req_scores AS (
  SELECT r.request_id, r.poisonous, any_value(p.log_prior) + sum(r.log_prob) AS score
  FROM req_w r JOIN priors p ON p.poisonous = r.poisonous
  GROUP BY r.request_id, r.poisonous
),
req_pred AS (
  SELECT request_id, poisonous AS prediction FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, poisonous ASC) AS rn FROM req_scores
  ) WHERE rn = 1
),
answered AS (
  SELECT c.request_id, c.received_at, c.status, c.detail, CASE WHEN c.status = 'ok' THEN p.prediction END AS prediction
  FROM checked2 c LEFT JOIN req_pred p USING (request_id)
)
