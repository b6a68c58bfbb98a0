-- Training rows with folded values, and the rejected requests that have every trait under some spelling.
rejected AS (
  SELECT DISTINCT ON (request_id) a.request_id, a.status, r.features
  FROM answered a JOIN predict_requests r USING (request_id) WHERE a.status <> 'ok'
),
named AS (
  SELECT request_id, e.key AS name, translate(trim(e.value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS value,
    replace(translate(trim(e.key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '_', '-') AS trait
  FROM (SELECT request_id, unnest(map_entries(features)) AS e FROM rejected)
),
traits AS (SELECT DISTINCT replace(feature, '_', '-') AS trait FROM domain),
complete AS (
  SELECT request_id FROM named LEFT JOIN (SELECT trait, true AS known FROM traits) USING (trait) GROUP BY request_id
  HAVING count(DISTINCT trait) FILTER (WHERE known) = (SELECT count(*) FROM traits) AND count(*) FILTER (WHERE known IS NULL) = 0
),
g_test AS (
  SELECT 0 AS grp, request_id AS id, replace(trait, '-', '_') AS feature, first(value ORDER BY name <> trait, name) AS value
  FROM named JOIN complete USING (request_id) GROUP BY request_id, trait
),
g_train AS (
  SELECT 0 AS grp, poisonous AS label, feature, translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS value FROM train_long
)
