-- with: specimen_model
, dreq AS (SELECT DISTINCT ON (request_id) * FROM predict_requests),
req_vals AS (
  SELECT r.request_id, r.received_at, e.key AS feature, e.value
  FROM dreq r, unnest(map_entries(r.features)) AS t(e)
  WHERE e.key IN ('cap-shape', 'cap-surface', 'cap-color', 'bruises', 'odor', 'gill-attachment', 'gill-spacing', 'gill-size', 'gill-color', 'stalk-shape', 'stalk-surface-above-ring', 'stalk-color-above-ring', 'veil-color', 'ring-number', 'ring-type', 'spore-print-color', 'population', 'habitat') AND e.value IS NOT NULL
),
dom_k AS (SELECT replace(feature, '_', '-') AS feature, value FROM domain)
SELECT CAST(date_trunc('week', timezone('UTC', received_at)) AS DATE) AS week, feature,
  count(*) AS requests,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dom_k d WHERE d.feature = v.feature AND d.value = v.value)) AS unseen,
  (count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dom_k d WHERE d.feature = v.feature AND d.value = v.value)))::DOUBLE / count(*) AS share
FROM req_vals v GROUP BY 1, 2
