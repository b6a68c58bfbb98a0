-- Training rows of two sets, specimens alone and specimens with verified requests, and later requests to test both.
usable AS (
  SELECT * FROM asked_long WHERE request_id NOT IN (SELECT request_id FROM asked_long WHERE value IS NULL)
),
early_verdict AS (
  SELECT request_id, arg_max(poisonous, (verified_at, feedback_id)) AS verdict FROM request_feedback
  WHERE poisonous IS NOT NULL AND verified_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' GROUP BY request_id
),
g_train AS (
  SELECT grp, poisonous AS label, feature, value FROM train_long, (VALUES ('specimens'), ('combined')) s(grp)
  UNION ALL
  SELECT 'combined', verdict, feature, value FROM usable JOIN early_verdict USING (request_id)
  WHERE received_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
),
g_test AS (
  SELECT grp, request_id AS id, feature, value
  FROM usable JOIN last_verdict USING (request_id), (VALUES ('specimens'), ('combined')) s(grp)
  WHERE received_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
)
