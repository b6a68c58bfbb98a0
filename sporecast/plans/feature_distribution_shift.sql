-- with: specimen_model
, dreq AS (SELECT DISTINCT ON (request_id) * FROM predict_requests),
req_vals AS (
  SELECT r.request_id, r.received_at, e.key AS feature, e.value
  FROM dreq r, unnest(map_entries(r.features)) AS t(e)
  WHERE e.key IN ('cap-shape', 'cap-surface', 'cap-color', 'bruises', 'odor', 'gill-attachment', 'gill-spacing', 'gill-size', 'gill-color', 'stalk-shape', 'stalk-surface-above-ring', 'stalk-color-above-ring', 'veil-color', 'ring-number', 'ring-type', 'spore-print-color', 'population', 'habitat') AND e.value IS NOT NULL
),
dom_k AS (SELECT replace(feature, '_', '-') AS feature, value FROM domain),
tr AS (SELECT replace(feature, '_', '-') AS feature, value, count(*) AS n FROM train_long GROUP BY 1, 2),
rq AS (SELECT feature, value, count(*) AS n FROM req_vals GROUP BY 1, 2),
both_ AS (
  SELECT coalesce(tr.feature, rq.feature) AS feature, coalesce(tr.n, 0) AS n_train, coalesce(rq.n, 0) AS n_req
  FROM tr FULL OUTER JOIN rq ON tr.feature = rq.feature AND tr.value = rq.value
)
,
shares AS (
  SELECT feature, n_req,
    abs(n_train::DOUBLE / sum(n_train) OVER (PARTITION BY feature)
        - coalesce(n_req::DOUBLE / nullif(sum(n_req) OVER (PARTITION BY feature), 0), 0)) AS gap
  FROM both_
)
SELECT feature, sum(n_req)::BIGINT AS requests, sum(gap) / 2 AS distance
FROM shares GROUP BY feature
