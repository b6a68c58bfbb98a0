SELECT request_id, count(*) AS verdicts,
  arg_min(poisonous, (verified_at, -feedback_id)) AS first_verdict,
  arg_max(poisonous, (verified_at, feedback_id)) AS last_verdict
FROM request_feedback WHERE poisonous IS NOT NULL
GROUP BY request_id HAVING count(DISTINCT poisonous) >= 2
