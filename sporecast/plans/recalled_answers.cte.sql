-- Requests for the release that answered them and for the newest release.
newest AS (SELECT release_id FROM model_releases ORDER BY released_at DESC, release_id DESC LIMIT 1),
g_test AS (
  SELECT DISTINCT u.release_id AS grp, a.request_id AS id, a.feature, a.value
  FROM asked_long a JOIN (
    SELECT request_id, release_id FROM request_routing
    UNION ALL SELECT request_id, n.release_id FROM request_routing, newest n
  ) u USING (request_id)
)
