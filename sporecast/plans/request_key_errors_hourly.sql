WITH keyed AS (
  SELECT *, coalesce(map_keys(features), []::VARCHAR[]) AS keys FROM (SELECT DISTINCT ON (request_id) * FROM predict_requests)
),
checked AS (
  SELECT *,
    list_sort(list_filter(['cap-shape', 'cap-surface', 'cap-color', 'bruises', 'odor', 'gill-attachment', 'gill-spacing', 'gill-size', 'gill-color', 'stalk-shape', 'stalk-surface-above-ring', 'stalk-color-above-ring', 'veil-color', 'ring-number', 'ring-type', 'spore-print-color', 'population', 'habitat'], lambda x: NOT list_contains(keys, x))) AS missing_list,
    list_sort(list_filter(keys, lambda x: NOT list_contains(['cap-shape', 'cap-surface', 'cap-color', 'bruises', 'odor', 'gill-attachment', 'gill-spacing', 'gill-size', 'gill-color', 'stalk-shape', 'stalk-surface-above-ring', 'stalk-color-above-ring', 'veil-color', 'ring-number', 'ring-type', 'spore-print-color', 'population', 'habitat'], x))) AS unknown_list
  FROM keyed
)
SELECT date_trunc('hour', timezone('UTC', received_at)) AS hour,
  count(*) AS requests,
  count(*) FILTER (WHERE len(missing_list) > 0) AS missing_features,
  count(*) FILTER (WHERE len(missing_list) = 0 AND len(unknown_list) > 0) AS unknown_features,
  count(*) FILTER (WHERE len(missing_list) = 0 AND len(unknown_list) = 0) AS keys_ok
FROM checked GROUP BY 1
