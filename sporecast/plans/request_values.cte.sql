-- Every expected feature that a request (counted once) carries with a value, by the UTC week of its arrival.
request_values AS (
  SELECT week, e.key AS feature, e.value AS value FROM (
    SELECT CAST(date_trunc('week', timezone('UTC', received_at)) AS DATE) AS week, unnest(map_entries(features)) AS e
    FROM (SELECT DISTINCT request_id, received_at, features FROM predict_requests)
  ) WHERE e.value IS NOT NULL AND e.key IN ('bruises', 'cap-color', 'cap-shape', 'cap-surface', 'gill-attachment', 'gill-color', 'gill-size', 'gill-spacing', 'habitat', 'odor', 'population', 'ring-number', 'ring-type', 'spore-print-color', 'stalk-color-above-ring', 'stalk-shape', 'stalk-surface-above-ring', 'veil-color')
)
