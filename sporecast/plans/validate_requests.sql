WITH keyed AS (
  SELECT *, coalesce(map_keys(features), []::VARCHAR[]) AS keys FROM predict_requests
),
checked AS (
  SELECT *,
    list_sort(list_filter(['cap-shape', 'cap-surface', 'cap-color', 'bruises', 'odor', 'gill-attachment', 'gill-spacing', 'gill-size', 'gill-color', 'stalk-shape', 'stalk-surface-above-ring', 'stalk-color-above-ring', 'veil-color', 'ring-number', 'ring-type', 'spore-print-color', 'population', 'habitat'], lambda x: NOT list_contains(keys, x))) AS missing_list,
    list_sort(list_filter(keys, lambda x: NOT list_contains(['cap-shape', 'cap-surface', 'cap-color', 'bruises', 'odor', 'gill-attachment', 'gill-spacing', 'gill-size', 'gill-color', 'stalk-shape', 'stalk-surface-above-ring', 'stalk-color-above-ring', 'veil-color', 'ring-number', 'ring-type', 'spore-print-color', 'population', 'habitat'], x))) AS unknown_list
  FROM keyed
)
SELECT request_id,
  CASE WHEN len(missing_list) > 0 THEN array_to_string(missing_list, ', ') END AS missing,
  CASE WHEN len(unknown_list) > 0 THEN array_to_string(unknown_list, ', ') END AS unknown
FROM checked
