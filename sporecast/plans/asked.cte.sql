-- Requests that name every feature and no other, once each, and their values;
-- the last verdict on each request.
asked AS (
  SELECT DISTINCT request_id, received_at, features FROM predict_requests
  WHERE list_sort(map_keys(features)) = ['bruises', 'cap-color', 'cap-shape', 'cap-surface', 'gill-attachment', 'gill-color', 'gill-size', 'gill-spacing', 'habitat', 'odor', 'population', 'ring-number', 'ring-type', 'spore-print-color', 'stalk-color-above-ring', 'stalk-shape', 'stalk-surface-above-ring', 'veil-color']
),
asked_long AS (
  SELECT request_id, received_at, replace(e.key, '-', '_') AS feature, e.value AS value
  FROM (SELECT request_id, received_at, unnest(map_entries(features)) AS e FROM asked)
),
last_verdict AS (
  SELECT request_id, arg_max(poisonous, (verified_at, feedback_id)) AS verdict
  FROM request_feedback WHERE poisonous IS NOT NULL GROUP BY request_id
)
