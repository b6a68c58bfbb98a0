-- with: specimen_model, requests_model
, verdicts AS (
  SELECT request_id, poisonous AS verdict FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY verified_at DESC, feedback_id DESC) AS rn
    FROM request_feedback WHERE poisonous IS NOT NULL
  ) WHERE rn = 1
),
reqs AS (SELECT DISTINCT request_id, received_at, status, prediction FROM answered)
SELECT CAST(date_trunc('month', timezone('UTC', r.received_at)) AS DATE) AS month,
  count(*) FILTER (WHERE status = 'ok') AS ok_requests,
  count(*) FILTER (WHERE status = 'ok' AND v.verdict IS NOT NULL) AS verified,
  count(*) FILTER (WHERE status = 'ok' AND v.verdict = r.prediction) AS correct,
  coalesce((count(*) FILTER (WHERE status = 'ok' AND v.verdict = r.prediction))::DOUBLE
           / nullif(count(*) FILTER (WHERE status = 'ok' AND v.verdict IS NOT NULL), 0), 0) AS accuracy
FROM reqs r LEFT JOIN verdicts v USING (request_id)
GROUP BY 1
