-- with: asked, release_rows, release_answers, grouped_model
, routed AS (
  SELECT release_id, count(*) AS requests FROM request_routing
  WHERE request_id IN (SELECT request_id FROM predict_requests) GROUP BY release_id
),
answered AS (
  SELECT g.grp AS release_id, count(*) AS ok_requests, count(v.verdict) AS verified,
         count(*) FILTER (WHERE v.verdict = g.prediction) AS correct
  FROM g_pred g LEFT JOIN last_verdict v ON v.request_id = g.id GROUP BY g.grp
)
SELECT release_id, version, coalesce(requests, 0) AS requests, coalesce(ok_requests, 0) AS ok_requests,
  coalesce(verified, 0) AS verified, coalesce(correct, 0) AS correct,
  coalesce(correct::DOUBLE / nullif(verified, 0), 0) AS accuracy
FROM model_releases LEFT JOIN routed USING (release_id) LEFT JOIN answered USING (release_id)
